WITH p AS (SELECT DISTINCT pseudo_id FROM patients WHERE pseudo_id IS NOT NULL)
SELECT p.pseudo_id,
  (SELECT count(*) FROM admission_log t WHERE t.pseudo_id = p.pseudo_id) AS admissions,
  (SELECT count(*) FROM smoking_answers t WHERE t.pseudo_id = p.pseudo_id) AS smoking,
  (SELECT count(*) FROM bmi_readings t WHERE t.pseudo_id = p.pseudo_id) AS bmi,
  (SELECT count(*) FROM bp_readings t WHERE t.pseudo_id = p.pseudo_id) AS bp,
  (SELECT count(*) FROM diagnosis_history t WHERE t.pseudo_id = p.pseudo_id) AS diagnoses,
  (SELECT count(*) FROM drug_administrations t WHERE t.pseudo_id = p.pseudo_id) AS drugs,
  (SELECT count(*) FROM lab_results t WHERE t.pseudo_id = p.pseudo_id) AS labs
FROM p
