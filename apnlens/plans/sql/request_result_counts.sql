-- Per logged request: matching report rows, those under the user's codes, and matching gate
-- rows under the user's codes; all null when the criteria are unusable.
SELECT request_id, matched_rows, entitled_rows, gate_entitled_rows FROM ({request_outcomes}) o
