WITH a AS (
  SELECT DISTINCT admission_id, pseudo_id, {parse:admission_date} AS admitted_at FROM admission_log
  WHERE {parse:admission_date} IS NOT NULL),
p AS (SELECT DISTINCT pseudo_id, birth_year, sex FROM patients),
earlier AS (
  SELECT a.admission_id, count(b.admission_id) AS n FROM a LEFT JOIN a b ON b.pseudo_id = a.pseudo_id AND b.admitted_at < a.admitted_at
  GROUP BY 1),
smoking AS (
  SELECT a.admission_id, max(CASE WHEN s.smoker = 'Ja' THEN 1 ELSE 0 END) AS smoker
  FROM a JOIN smoking_answers s ON s.pseudo_id = a.pseudo_id AND s.recorded_at < a.admitted_at GROUP BY 1),
diagnoses AS (
  SELECT a.admission_id, max(CASE WHEN contains(lower(d.description), 'diabetes') THEN 1 ELSE 0 END) AS diabetes
  FROM a JOIN diagnosis_history d ON d.pseudo_id = a.pseudo_id AND d.recorded_at < a.admitted_at GROUP BY 1),
drugs AS (
  SELECT a.admission_id, max(CASE WHEN d.atc_code IN ({ace_codes}) THEN 1 ELSE 0 END) AS ace,
         max(CASE WHEN d.atc_code IN ({beta_codes}) THEN 1 ELSE 0 END) AS beta
  FROM a JOIN drug_administrations d ON d.pseudo_id = a.pseudo_id AND d.administered_at < a.admitted_at GROUP BY 1),
labs AS (
  SELECT a.admission_id, arg_max(l.lab_value, l.seq) AS creatinine
  FROM a JOIN lab_results l ON l.pseudo_id = a.pseudo_id AND l.received_at < a.admitted_at
  WHERE l.lab_code = 'RKRE;BL' AND l.lab_value IS NOT NULL AND NOT isnan(l.lab_value) GROUP BY 1)
SELECT a.admission_id, a.pseudo_id, a.admitted_at,
       CAST(CASE p.sex WHEN 'Man' THEN 0 WHEN 'Vrouw' THEN 1 END AS INTEGER) AS sex,
       CAST(year(a.admitted_at) - p.birth_year AS INTEGER) AS age,
       earlier.n AS previous_admissions,
       coalesce(smoker, 0) AS smoker, coalesce(diabetes, 0) AS diabetes, ace, beta, creatinine
FROM a JOIN p USING (pseudo_id) JOIN earlier USING (admission_id)
LEFT JOIN smoking USING (admission_id) LEFT JOIN diagnoses USING (admission_id)
LEFT JOIN drugs USING (admission_id) LEFT JOIN labs USING (admission_id)
