SELECT 'patients' AS stage, count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM patients
UNION ALL
SELECT 'admission_log' AS stage, count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM admission_log
UNION ALL
SELECT 'smoking_answers' AS stage, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM smoking_answers
UNION ALL
SELECT 'bmi_readings' AS stage, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM bmi_readings
UNION ALL
SELECT 'bp_readings' AS stage, count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM bp_readings
UNION ALL
SELECT 'diagnosis_history' AS stage, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM diagnosis_history
UNION ALL
SELECT 'drug_administrations' AS stage, count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM drug_administrations
UNION ALL
SELECT 'lab_results' AS stage, count(*) AS rows, CAST(6 AS INTEGER) AS columns FROM lab_results
UNION ALL
SELECT 'cohort' AS stage, count(*) AS rows, CAST(11 AS INTEGER) AS columns FROM {include:build_cohort}
