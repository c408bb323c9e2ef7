-- Every logged request with its counts and status ('invalid', 'denied', 'found', 'no_record').
-- Criteria: '' is not supplied; text compares exactly; msisdn_nsk and economic_code_n are
-- integers after trimming spaces. Other statements embed this one as {request_outcomes}.
WITH req AS (
  SELECT request_id, requested_at, user_name, actual_apn_v, kit_number_v,
         msisdn_nsk <> '' AS has_m, actual_apn_v <> '' AS has_a,
         economic_code_n <> '' AS has_c, kit_number_v <> '' AS has_k,
         CASE WHEN regexp_full_match(trim(msisdn_nsk), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(msisdn_nsk) AS BIGINT) END AS m,
         CASE WHEN regexp_full_match(trim(economic_code_n), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(economic_code_n) AS BIGINT) END AS c
  FROM report_requests),
typed AS (
  SELECT *, (has_m OR has_a OR has_c OR has_k)
            AND (NOT has_m OR m IS NOT NULL) AND (NOT has_c OR c IS NOT NULL) AS valid
  FROM req),
counted AS (
  SELECT t.request_id, t.valid,
    (SELECT COUNT(*) FROM apn_reports r
      WHERE (NOT t.has_m OR r.msisdn_nsk = t.m) AND (NOT t.has_a OR r.actual_apn_v = t.actual_apn_v)
        AND (NOT t.has_c OR r.economic_code_n = t.c) AND (NOT t.has_k OR r.kit_number_v = t.kit_number_v)
    ) AS matched_rows,
    (SELECT COUNT(*) FROM apn_reports r
      WHERE (NOT t.has_m OR r.msisdn_nsk = t.m) AND (NOT t.has_a OR r.actual_apn_v = t.actual_apn_v)
        AND (NOT t.has_c OR r.economic_code_n = t.c) AND (NOT t.has_k OR r.kit_number_v = t.kit_number_v)
        AND r.economic_code_n IN (SELECT e.economic_code_n FROM entitlements e WHERE e.user_name = t.user_name)
    ) AS entitled_rows,
    (SELECT COUNT(*) FROM gate_reports r
      WHERE (NOT t.has_m OR r.msisdn_nsk = t.m) AND (NOT t.has_a OR r.actual_apn_v = t.actual_apn_v)
        AND (NOT t.has_c OR r.economic_code_n = t.c) AND (NOT t.has_k OR r.kit_number_v = t.kit_number_v)
        AND r.economic_code_n IN (SELECT e.economic_code_n FROM entitlements e WHERE e.user_name = t.user_name)
    ) AS gate_entitled_rows
  FROM typed t)
SELECT c.request_id, t.requested_at, t.user_name, c.valid,
       CASE WHEN c.valid THEN c.matched_rows END AS matched_rows,
       CASE WHEN c.valid THEN c.entitled_rows END AS entitled_rows,
       CASE WHEN c.valid THEN c.gate_entitled_rows END AS gate_entitled_rows,
       CASE WHEN NOT c.valid THEN 'invalid'
            WHEN c.gate_entitled_rows = 0 THEN 'denied'
            WHEN c.matched_rows > 0 THEN 'found'
            ELSE 'no_record' END AS status
FROM counted c JOIN typed t ON t.request_id = c.request_id
