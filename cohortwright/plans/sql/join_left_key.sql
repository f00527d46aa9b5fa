WITH b AS (
  SELECT pseudo_id, contact_id AS bmi_contact_id, bmi FROM (
    SELECT pseudo_id, contact_id, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
           row_number() OVER (PARTITION BY pseudo_id ORDER BY contact_id ASC NULLS LAST,
                              CASE WHEN isnan(bmi) THEN NULL ELSE bmi END ASC NULLS LAST) AS rn
    FROM bmi_readings WHERE pseudo_id IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT pseudo_id,
         max(CASE WHEN coalesce(smoker, 'missing') = 'Ja' THEN 1
                  WHEN coalesce(smoker, 'missing') IN ('Nee', 'N.b.', 'missing') THEN 0 END) AS smoker
  FROM smoking_answers WHERE pseudo_id IS NOT NULL GROUP BY pseudo_id)
SELECT p.pseudo_id, p.birth_year, p.birth_month, p.sex, p.death_date, b.bmi_contact_id, b.bmi,
       CAST(s.smoker AS INTEGER) AS smoker
FROM patients p LEFT JOIN b ON p.pseudo_id = b.pseudo_id LEFT JOIN s ON p.pseudo_id = s.pseudo_id
