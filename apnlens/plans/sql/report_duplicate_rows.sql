-- Report row values present at least twice (nulls group together), with their copies.
SELECT msisdn_nsk, actual_apn_v, economic_code_n, kit_number_v, company_name, usage_day,
       data_volume_mb, session_count, subscriber_status, COUNT(*) AS copies
FROM apn_reports
GROUP BY ALL
HAVING COUNT(*) >= 2
