WITH p AS (SELECT DISTINCT pseudo_id, birth_year, sex, death_date FROM patients),
adm AS (
  SELECT pseudo_id, d AS admission_date FROM (
    SELECT pseudo_id, {parse:admission_date} AS d,
           row_number() OVER (PARTITION BY pseudo_id
                              ORDER BY {parse:admission_date} ASC NULLS LAST, admission_id ASC NULLS LAST) AS rn
    FROM admission_log WHERE pseudo_id IS NOT NULL) WHERE rn = 1),
smk AS (
  SELECT pseudo_id,
         max(CASE WHEN coalesce(smoker, 'missing') = 'Ja' THEN 1
                  WHEN coalesce(smoker, 'missing') IN ('Nee', 'N.b.', 'missing') THEN 0 END) AS smoker
  FROM smoking_answers WHERE pseudo_id IS NOT NULL GROUP BY pseudo_id),
bmi AS (
  SELECT pseudo_id, v AS bmi FROM (
    SELECT pseudo_id, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS v,
           row_number() OVER (PARTITION BY pseudo_id ORDER BY contact_id ASC NULLS LAST,
                              CASE WHEN isnan(bmi) THEN NULL ELSE bmi END ASC NULLS LAST) AS rn
    FROM bmi_readings WHERE pseudo_id IS NOT NULL) WHERE rn = 1),
bp AS (
  SELECT pseudo_id, v AS systolic FROM (
    SELECT pseudo_id, CASE WHEN isnan(systolic) THEN NULL ELSE systolic END AS v,
           row_number() OVER (PARTITION BY pseudo_id ORDER BY contact_id ASC NULLS LAST,
                              CASE WHEN isnan(systolic) THEN NULL ELSE systolic END ASC NULLS LAST) AS rn
    FROM bp_readings WHERE pseudo_id IS NOT NULL) WHERE rn = 1),
dia AS (
  SELECT pseudo_id, max(CASE WHEN contains(lower(description), 'diabetes') THEN 1 ELSE 0 END) AS diabetes
  FROM diagnosis_history WHERE pseudo_id IS NOT NULL GROUP BY pseudo_id),
drug AS (
  SELECT pseudo_id,
         max(CASE WHEN atc_code IN ({ace_codes}) THEN 1 ELSE 0 END) AS ace,
         max(CASE WHEN atc_code IN ({beta_codes}) THEN 1 ELSE 0 END) AS beta
  FROM drug_administrations WHERE pseudo_id IS NOT NULL GROUP BY pseudo_id),
lab_rows AS (
  SELECT pseudo_id, seq, CASE WHEN isnan(lab_value) THEN NULL ELSE lab_value END AS v
  FROM lab_results WHERE pseudo_id IS NOT NULL AND lab_code = 'RKRE;BL'),
lab_last AS (
  SELECT pseudo_id, v FROM (
    SELECT pseudo_id, v, row_number() OVER (PARTITION BY pseudo_id ORDER BY seq DESC) AS rn
    FROM lab_rows WHERE v IS NOT NULL) WHERE rn = 1),
lab AS (
  SELECT k.pseudo_id, l.v AS creatinine
  FROM (SELECT DISTINCT pseudo_id FROM lab_rows) k LEFT JOIN lab_last l USING (pseudo_id))
SELECT p.pseudo_id,
       CAST(CASE p.sex WHEN 'Man' THEN 0 WHEN 'Vrouw' THEN 1 END AS INTEGER) AS sex,
       CAST(year(adm.admission_date) - p.birth_year AS INTEGER) AS age,
       CAST(coalesce(smk.smoker, 0) AS INTEGER) AS smoker,
       bmi.bmi,
       CAST(coalesce(dia.diabetes, 0) AS INTEGER) AS diabetes,
       bp.systolic,
       CAST(drug.ace AS INTEGER) AS ace,
       date_diff('second', adm.admission_date, {parse:p.death_date}) AS survival_s,
       CAST(drug.beta AS INTEGER) AS beta,
       lab.creatinine
FROM p
LEFT JOIN adm USING (pseudo_id)
LEFT JOIN smk USING (pseudo_id)
LEFT JOIN bmi USING (pseudo_id)
LEFT JOIN bp USING (pseudo_id)
LEFT JOIN dia USING (pseudo_id)
LEFT JOIN drug USING (pseudo_id)
LEFT JOIN lab USING (pseudo_id)
WHERE bmi.bmi IS NOT NULL AND bp.systolic IS NOT NULL
