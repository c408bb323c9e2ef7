-- Every logged attempt, repeats kept, flagged when a credential row has the same user and digest.
SELECT a.attempt_id, a.attempted_at, a.user_name,
       EXISTS (SELECT 1 FROM credentials c
               WHERE c.user_name = a.user_name AND c.secret_digest = a.secret_digest) AS matched
FROM login_attempts a
