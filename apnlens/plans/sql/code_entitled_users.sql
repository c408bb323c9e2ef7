-- Per non-null report code: its rows and the distinct users granted it.
SELECT r.economic_code_n, r.row_count, COALESCE(u.user_count, 0) AS user_count
FROM (SELECT economic_code_n, COUNT(*) AS row_count
      FROM apn_reports WHERE economic_code_n IS NOT NULL GROUP BY economic_code_n) r
LEFT JOIN (SELECT economic_code_n, COUNT(DISTINCT user_name) AS user_count
           FROM entitlements WHERE economic_code_n IS NOT NULL GROUP BY economic_code_n) u
  ON u.economic_code_n = r.economic_code_n
