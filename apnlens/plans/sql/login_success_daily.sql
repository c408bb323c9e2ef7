-- Attempts per UTC day (one per attempt_id), matched and unmatched, with distinct users.
WITH a AS (SELECT DISTINCT attempt_id, attempted_at, user_name, secret_digest FROM login_attempts),
f AS (SELECT a.*, EXISTS (SELECT 1 FROM credentials c
                          WHERE c.user_name = a.user_name
                            AND c.secret_digest = a.secret_digest) AS matched
      FROM a)
SELECT CAST(attempted_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE matched) AS matched, COUNT(*) FILTER (WHERE NOT matched) AS unmatched,
       COUNT(DISTINCT user_name) AS distinct_users
FROM f
GROUP BY ALL
