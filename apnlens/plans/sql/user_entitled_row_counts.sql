-- Per user with a non-null grant: codes held, report rows under them, distinct phones.
WITH g AS (SELECT DISTINCT user_name, economic_code_n FROM entitlements
           WHERE economic_code_n IS NOT NULL),
codes AS (SELECT user_name, COUNT(*) AS code_count FROM g GROUP BY user_name),
hits AS (SELECT g.user_name, COUNT(*) AS row_count, COUNT(DISTINCT r.msisdn_nsk) AS msisdn_count
         FROM g JOIN apn_reports r ON r.economic_code_n = g.economic_code_n
         GROUP BY g.user_name)
SELECT c.user_name, c.code_count, COALESCE(h.row_count, 0) AS row_count,
       COALESCE(h.msisdn_count, 0) AS msisdn_count
FROM codes c LEFT JOIN hits h ON h.user_name = c.user_name
