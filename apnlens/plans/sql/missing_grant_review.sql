-- Codes on the gate rows that each denied request matches, counted for each user.
SELECT user_name, economic_code_n, COUNT(*) AS denied_requests, MAX(requested_at) AS last_denied_at
FROM (
  SELECT DISTINCT q.request_id, q.requested_at, q.user_name, g.economic_code_n
  FROM ({request_outcomes}) o
  JOIN report_requests q ON q.request_id = o.request_id AND o.status = 'denied'
  JOIN gate_reports g
    ON (q.msisdn_nsk = '' OR g.msisdn_nsk = TRY_CAST(trim(q.msisdn_nsk) AS BIGINT))
   AND (q.actual_apn_v = '' OR g.actual_apn_v = q.actual_apn_v)
   AND (q.economic_code_n = '' OR g.economic_code_n = TRY_CAST(trim(q.economic_code_n) AS BIGINT))
   AND (q.kit_number_v = '' OR g.kit_number_v = q.kit_number_v)
  WHERE g.economic_code_n IS NOT NULL)
GROUP BY ALL
