-- Row values whose copy counts differ between the report table and its gate copy.
WITH a AS (SELECT msisdn_nsk, actual_apn_v, economic_code_n, kit_number_v, company_name,
                  usage_day, data_volume_mb, session_count, subscriber_status, COUNT(*) AS n
           FROM apn_reports GROUP BY ALL),
b AS (SELECT msisdn_nsk, actual_apn_v, economic_code_n, kit_number_v, company_name,
             usage_day, data_volume_mb, session_count, subscriber_status, COUNT(*) AS n
      FROM gate_reports GROUP BY ALL)
SELECT COALESCE(a.msisdn_nsk, b.msisdn_nsk) AS msisdn_nsk,
       CASE WHEN a.n IS NULL THEN b.actual_apn_v ELSE a.actual_apn_v END AS actual_apn_v,
       CASE WHEN a.n IS NULL THEN b.economic_code_n ELSE a.economic_code_n END AS economic_code_n,
       CASE WHEN a.n IS NULL THEN b.kit_number_v ELSE a.kit_number_v END AS kit_number_v,
       CASE WHEN a.n IS NULL THEN b.company_name ELSE a.company_name END AS company_name,
       CASE WHEN a.n IS NULL THEN b.usage_day ELSE a.usage_day END AS usage_day,
       CASE WHEN a.n IS NULL THEN b.data_volume_mb ELSE a.data_volume_mb END AS data_volume_mb,
       CASE WHEN a.n IS NULL THEN b.session_count ELSE a.session_count END AS session_count,
       CASE WHEN a.n IS NULL THEN b.subscriber_status ELSE a.subscriber_status END AS subscriber_status,
       COALESCE(a.n, 0) AS report_copies, COALESCE(b.n, 0) AS gate_copies
FROM a FULL JOIN b
  ON a.msisdn_nsk IS NOT DISTINCT FROM b.msisdn_nsk
 AND a.actual_apn_v IS NOT DISTINCT FROM b.actual_apn_v
 AND a.economic_code_n IS NOT DISTINCT FROM b.economic_code_n
 AND a.kit_number_v IS NOT DISTINCT FROM b.kit_number_v
 AND a.company_name IS NOT DISTINCT FROM b.company_name
 AND a.usage_day IS NOT DISTINCT FROM b.usage_day
 AND a.data_volume_mb IS NOT DISTINCT FROM b.data_volume_mb
 AND a.session_count IS NOT DISTINCT FROM b.session_count
 AND a.subscriber_status IS NOT DISTINCT FROM b.subscriber_status
WHERE COALESCE(a.n, 0) <> COALESCE(b.n, 0)
