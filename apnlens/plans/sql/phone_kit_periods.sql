-- Unbroken runs of a phone's reported days on all of which it uses the same SIM kit.
WITH used AS (SELECT DISTINCT msisdn_nsk, kit_number_v, usage_day FROM apn_reports WHERE kit_number_v IS NOT NULL),
placed AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY msisdn_nsk ORDER BY usage_day)
            - ROW_NUMBER() OVER (PARTITION BY msisdn_nsk, kit_number_v ORDER BY usage_day) AS run
  FROM used)
SELECT msisdn_nsk, kit_number_v, MIN(usage_day) AS first_day, MAX(usage_day) AS last_day, COUNT(*) AS reported_days
FROM placed GROUP BY msisdn_nsk, kit_number_v, run
