SELECT 'patients' AS table_name, reason, CAST(rows AS BIGINT) AS rows FROM (
  WITH g AS (SELECT *, count(*) AS n FROM patients GROUP BY ALL)
    SELECT 'null_key' AS reason, sum(n) FILTER (WHERE pseudo_id IS NULL) AS rows FROM g
    UNION ALL SELECT 'repeated_row', sum(n - 1) FROM g
    UNION ALL SELECT 'empty_date', sum(n) FILTER (WHERE death_date = '') FROM g
    UNION ALL SELECT 'bad_date', sum(n) FILTER (WHERE (death_date <> '' AND {parse:death_date} IS NULL)) FROM g
) WHERE rows > 0
UNION ALL
SELECT 'admission_log' AS table_name, reason, CAST(rows AS BIGINT) AS rows FROM (
  WITH g AS (SELECT *, count(*) AS n FROM admission_log GROUP BY ALL)
    SELECT 'null_key' AS reason, sum(n) FILTER (WHERE pseudo_id IS NULL) AS rows FROM g
    UNION ALL SELECT 'unknown_key', sum(n) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients WHERE pseudo_id IS NOT NULL)) FROM g
    UNION ALL SELECT 'repeated_row', sum(n - 1) FROM g
    UNION ALL SELECT 'empty_date', sum(n) FILTER (WHERE admission_date = '') FROM g
    UNION ALL SELECT 'bad_date', sum(n) FILTER (WHERE (admission_date <> '' AND {parse:admission_date} IS NULL)) FROM g
) WHERE rows > 0
UNION ALL
SELECT 'smoking_answers' AS table_name, reason, CAST(rows AS BIGINT) AS rows FROM (
  WITH g AS (SELECT *, count(*) AS n FROM smoking_answers GROUP BY ALL)
    SELECT 'null_key' AS reason, sum(n) FILTER (WHERE pseudo_id IS NULL) AS rows FROM g
    UNION ALL SELECT 'unknown_key', sum(n) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients WHERE pseudo_id IS NOT NULL)) FROM g
    UNION ALL SELECT 'repeated_row', sum(n - 1) FROM g
) WHERE rows > 0
UNION ALL
SELECT 'bmi_readings' AS table_name, reason, CAST(rows AS BIGINT) AS rows FROM (
  WITH g AS (SELECT *, count(*) AS n FROM bmi_readings GROUP BY ALL)
    SELECT 'null_key' AS reason, sum(n) FILTER (WHERE pseudo_id IS NULL) AS rows FROM g
    UNION ALL SELECT 'unknown_key', sum(n) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients WHERE pseudo_id IS NOT NULL)) FROM g
    UNION ALL SELECT 'repeated_row', sum(n - 1) FROM g
) WHERE rows > 0
UNION ALL
SELECT 'bp_readings' AS table_name, reason, CAST(rows AS BIGINT) AS rows FROM (
  WITH g AS (SELECT *, count(*) AS n FROM bp_readings GROUP BY ALL)
    SELECT 'null_key' AS reason, sum(n) FILTER (WHERE pseudo_id IS NULL) AS rows FROM g
    UNION ALL SELECT 'unknown_key', sum(n) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients WHERE pseudo_id IS NOT NULL)) FROM g
    UNION ALL SELECT 'repeated_row', sum(n - 1) FROM g
) WHERE rows > 0
UNION ALL
SELECT 'diagnosis_history' AS table_name, reason, CAST(rows AS BIGINT) AS rows FROM (
  WITH g AS (SELECT *, count(*) AS n FROM diagnosis_history GROUP BY ALL)
    SELECT 'null_key' AS reason, sum(n) FILTER (WHERE pseudo_id IS NULL) AS rows FROM g
    UNION ALL SELECT 'unknown_key', sum(n) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients WHERE pseudo_id IS NOT NULL)) FROM g
    UNION ALL SELECT 'repeated_row', sum(n - 1) FROM g
) WHERE rows > 0
UNION ALL
SELECT 'drug_administrations' AS table_name, reason, CAST(rows AS BIGINT) AS rows FROM (
  WITH g AS (SELECT *, count(*) AS n FROM drug_administrations GROUP BY ALL)
    SELECT 'null_key' AS reason, sum(n) FILTER (WHERE pseudo_id IS NULL) AS rows FROM g
    UNION ALL SELECT 'unknown_key', sum(n) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients WHERE pseudo_id IS NOT NULL)) FROM g
    UNION ALL SELECT 'repeated_row', sum(n - 1) FROM g
) WHERE rows > 0
UNION ALL
SELECT 'lab_results' AS table_name, reason, CAST(rows AS BIGINT) AS rows FROM (
  WITH g AS (SELECT *, count(*) AS n FROM lab_results GROUP BY ALL)
    SELECT 'null_key' AS reason, sum(n) FILTER (WHERE pseudo_id IS NULL) AS rows FROM g
    UNION ALL SELECT 'unknown_key', sum(n) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients WHERE pseudo_id IS NOT NULL)) FROM g
    UNION ALL SELECT 'repeated_row', sum(n - 1) FROM g
    UNION ALL SELECT 'not_finite', sum(n) FILTER (WHERE (isnan(lab_value) OR isinf(lab_value))) FROM g
) WHERE rows > 0
