-- Released requests whose released rows include codes the user holds no grant for.
SELECT request_id, user_name, matched_rows AS released_rows,
       matched_rows - entitled_rows AS exposed_rows
FROM ({request_outcomes}) o
WHERE status = 'found' AND matched_rows - entitled_rows > 0
