-- Users with at least five distinct failed attempts in one 10-minute window since the epoch.
WITH a AS (SELECT DISTINCT attempt_id, attempted_at, user_name, secret_digest FROM login_attempts),
f AS (SELECT user_name, attempt_id,
             to_timestamp(floor(epoch(attempted_at) / 600) * 600) AS window_start
      FROM a
      WHERE NOT EXISTS (SELECT 1 FROM credentials c
                        WHERE c.user_name = a.user_name AND c.secret_digest = a.secret_digest))
SELECT user_name, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       COUNT(DISTINCT attempt_id) AS failed
FROM f
GROUP BY user_name, window_start
HAVING COUNT(DISTINCT attempt_id) >= 5
