WITH b AS (
  SELECT pseudo_id, contact_id AS bmi_contact_id, bmi FROM (
    SELECT pseudo_id, contact_id, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
           row_number() OVER (PARTITION BY pseudo_id ORDER BY contact_id ASC NULLS LAST,
                              CASE WHEN isnan(bmi) THEN NULL ELSE bmi END ASC NULLS LAST) AS rn
    FROM bmi_readings WHERE pseudo_id IS NOT NULL) WHERE rn = 1),
p AS (
  SELECT pseudo_id, contact_id AS bp_contact_id, systolic FROM (
    SELECT pseudo_id, contact_id, CASE WHEN isnan(systolic) THEN NULL ELSE systolic END AS systolic,
           row_number() OVER (PARTITION BY pseudo_id ORDER BY contact_id ASC NULLS LAST,
                              CASE WHEN isnan(systolic) THEN NULL ELSE systolic END ASC NULLS LAST) AS rn
    FROM bp_readings WHERE pseudo_id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(b.pseudo_id, p.pseudo_id) AS pseudo_id, b.bmi_contact_id, b.bmi, p.bp_contact_id, p.systolic
FROM b FULL OUTER JOIN p ON b.pseudo_id = p.pseudo_id
