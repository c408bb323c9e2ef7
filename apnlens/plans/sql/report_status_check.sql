-- Outcome of the default search: user 'ebr.ops', actual_apn_v = 'internet'.
WITH s AS (
  SELECT CASE
    WHEN NOT EXISTS (SELECT 1 FROM gate_reports g
                     WHERE g.actual_apn_v = 'internet'
                       AND g.economic_code_n IN (SELECT economic_code_n FROM entitlements
                                                 WHERE user_name = 'ebr.ops'))
      THEN 'denied'
    WHEN EXISTS (SELECT 1 FROM apn_reports r WHERE r.actual_apn_v = 'internet') THEN 'found'
    ELSE 'no_record' END AS status)
SELECT status,
       CASE status WHEN 'found' THEN 'Some records were found!'
                   WHEN 'no_record' THEN 'There was no record!'
                   ELSE 'You don''t have sufficient permission to see the results!' END AS message
FROM s
