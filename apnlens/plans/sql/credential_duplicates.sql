-- Users with more than one credential row or a missing digest.
SELECT user_name, COUNT(*) AS row_count, COUNT(DISTINCT secret_digest) AS digest_count,
       COUNT(*) FILTER (WHERE secret_digest IS NULL) AS null_digests
FROM credentials
GROUP BY user_name
HAVING COUNT(*) > 1 OR COUNT(*) FILTER (WHERE secret_digest IS NULL) > 0
