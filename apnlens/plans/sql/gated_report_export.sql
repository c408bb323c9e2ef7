-- All rows of the default search, released when a matching gate row carries a user-held code.
SELECT * FROM apn_reports
WHERE actual_apn_v = 'internet'
  AND EXISTS (SELECT 1 FROM gate_reports g
              WHERE g.actual_apn_v = 'internet'
                AND g.economic_code_n IN (SELECT economic_code_n FROM entitlements
                                          WHERE user_name = 'ebr.ops'))
