SELECT 'admission_log' AS table_name,
       count(*) FILTER (WHERE pseudo_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_key_rows,
       count(DISTINCT pseudo_id) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_keys
FROM admission_log
UNION ALL
SELECT 'smoking_answers' AS table_name,
       count(*) FILTER (WHERE pseudo_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_key_rows,
       count(DISTINCT pseudo_id) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_keys
FROM smoking_answers
UNION ALL
SELECT 'bmi_readings' AS table_name,
       count(*) FILTER (WHERE pseudo_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_key_rows,
       count(DISTINCT pseudo_id) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_keys
FROM bmi_readings
UNION ALL
SELECT 'bp_readings' AS table_name,
       count(*) FILTER (WHERE pseudo_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_key_rows,
       count(DISTINCT pseudo_id) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_keys
FROM bp_readings
UNION ALL
SELECT 'diagnosis_history' AS table_name,
       count(*) FILTER (WHERE pseudo_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_key_rows,
       count(DISTINCT pseudo_id) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_keys
FROM diagnosis_history
UNION ALL
SELECT 'drug_administrations' AS table_name,
       count(*) FILTER (WHERE pseudo_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_key_rows,
       count(DISTINCT pseudo_id) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_keys
FROM drug_administrations
UNION ALL
SELECT 'lab_results' AS table_name,
       count(*) FILTER (WHERE pseudo_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_key_rows,
       count(DISTINCT pseudo_id) FILTER (WHERE pseudo_id IS NOT NULL AND pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS unknown_keys
FROM lab_results
