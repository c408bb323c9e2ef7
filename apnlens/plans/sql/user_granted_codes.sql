-- Every user's granted company codes, once each; null grants have no row.
SELECT DISTINCT user_name, economic_code_n
FROM entitlements
WHERE economic_code_n IS NOT NULL
