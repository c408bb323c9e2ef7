-- Every logged request with its user's last successful login at or before it.
SELECT r.request_id, r.user_name, MAX(l.attempted_at) AS last_login_at, COUNT(l.attempted_at) > 0 AS logged_in
FROM report_requests r
LEFT JOIN (SELECT a.user_name, a.attempted_at FROM login_attempts a
           JOIN credentials c ON c.user_name = a.user_name AND c.secret_digest = a.secret_digest) l
  ON l.user_name = r.user_name AND l.attempted_at <= r.requested_at
GROUP BY r.request_id, r.user_name
