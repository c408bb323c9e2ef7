-- Incoming elements whose id exists in the registry with other attributes.
SELECT neid, differing, incoming_name, registry_name FROM (
  SELECT i.neid,
         list_filter([CASE WHEN i.net_name IS DISTINCT FROM r.net_name THEN 'net_name' END,
                      CASE WHEN i.name IS DISTINCT FROM r.name THEN 'name' END,
                      CASE WHEN i.city_name IS DISTINCT FROM r.city_name THEN 'city_name' END,
                      CASE WHEN i.type_name IS DISTINCT FROM r.type_name THEN 'type_name' END,
                      CASE WHEN i.ne_factory IS DISTINCT FROM r.ne_factory THEN 'ne_factory' END,
                      CASE WHEN i.o_prefix IS DISTINCT FROM r.o_prefix THEN 'o_prefix' END],
                     lambda x: x IS NOT NULL) AS differing,
         i.name AS incoming_name, r.name AS registry_name
  FROM incoming_elements i JOIN network_elements r ON i.neid = r.neid) p
WHERE len(differing) > 0
