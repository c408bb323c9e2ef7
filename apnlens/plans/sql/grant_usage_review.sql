-- Every grant with the usable requests of its user that match report rows under it.
SELECT g.user_name, g.economic_code_n, COUNT(u.request_id) AS request_count, MAX(u.requested_at) AS last_used_at
FROM (SELECT DISTINCT user_name, economic_code_n FROM entitlements WHERE economic_code_n IS NOT NULL) g
LEFT JOIN (
  SELECT DISTINCT q.request_id, q.requested_at, q.user_name, r.economic_code_n
  FROM ({request_outcomes}) o
  JOIN report_requests q ON q.request_id = o.request_id AND o.valid
  JOIN apn_reports r
    ON (q.msisdn_nsk = '' OR r.msisdn_nsk = TRY_CAST(trim(q.msisdn_nsk) AS BIGINT))
   AND (q.actual_apn_v = '' OR r.actual_apn_v = q.actual_apn_v)
   AND (q.economic_code_n = '' OR r.economic_code_n = TRY_CAST(trim(q.economic_code_n) AS BIGINT))
   AND (q.kit_number_v = '' OR r.kit_number_v = q.kit_number_v)
) u ON u.user_name = g.user_name AND u.economic_code_n = g.economic_code_n
GROUP BY ALL
