-- Data volume and sessions per user, company code the user holds, and day.
SELECT g.user_name, g.economic_code_n, r.usage_day,
       SUM(r.data_volume_mb) AS total_volume_mb, CAST(SUM(r.session_count) AS BIGINT) AS total_sessions
FROM (SELECT DISTINCT user_name, economic_code_n FROM entitlements) g
JOIN apn_reports r ON r.economic_code_n = g.economic_code_n
GROUP BY ALL
