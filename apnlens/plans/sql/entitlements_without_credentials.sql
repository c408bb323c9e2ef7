-- Distinct grants (null codes included) of user names with no credential row.
SELECT DISTINCT user_name, economic_code_n
FROM entitlements e
WHERE NOT EXISTS (SELECT 1 FROM credentials c WHERE c.user_name = e.user_name)
