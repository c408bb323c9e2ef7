-- Rows of the default search (user 'ebr.ops', actual_apn_v = 'internet') under the user's codes.
SELECT * FROM apn_reports
WHERE actual_apn_v = 'internet'
  AND economic_code_n IN (SELECT economic_code_n FROM entitlements WHERE user_name = 'ebr.ops')
