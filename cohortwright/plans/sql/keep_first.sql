SELECT pseudo_id, contact_id, bmi FROM (
  SELECT pseudo_id, contact_id, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
         row_number() OVER (PARTITION BY pseudo_id ORDER BY contact_id ASC NULLS LAST,
                            CASE WHEN isnan(bmi) THEN NULL ELSE bmi END ASC NULLS LAST) AS rn
  FROM bmi_readings WHERE pseudo_id IS NOT NULL) WHERE rn = 1
