-- Every logged request's outcome.
SELECT request_id, user_name, status FROM ({request_outcomes}) o
