-- The registry after appending incoming rows whose id is NOT IN the registry (SQL null rules).
SELECT * FROM network_elements
UNION ALL
SELECT net_name, name, city_name, type_name, neid, CAST(NULL AS VARCHAR) AS ne_type, ne_factory,
       o_prefix, CAST(NULL AS VARCHAR) AS last_file, CAST(NULL AS TIMESTAMPTZ) AS last_try,
       CAST(NULL AS TIMESTAMPTZ) AS last_modified
FROM incoming_elements
WHERE neid NOT IN (SELECT neid FROM network_elements)
