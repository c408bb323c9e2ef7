-- Requests per UTC day and outcome, with distinct users.
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, status,
       COUNT(*) AS requests, COUNT(DISTINCT user_name) AS users
FROM ({request_outcomes}) o
GROUP BY ALL
