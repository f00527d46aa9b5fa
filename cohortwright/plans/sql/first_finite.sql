SELECT pseudo_id, lab_code, seq AS first_seq, lab_value AS first_value FROM (
  SELECT pseudo_id, lab_code, seq, lab_value,
         row_number() OVER (PARTITION BY pseudo_id, lab_code ORDER BY seq) AS rn
  FROM lab_results
  WHERE pseudo_id IS NOT NULL AND lab_value IS NOT NULL AND isfinite(lab_value)) WHERE rn = 1
