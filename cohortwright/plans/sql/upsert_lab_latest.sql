SELECT pseudo_id, lab_code, lab_value AS last_value, seq AS last_seq, collected_at FROM (
  SELECT pseudo_id, lab_code, lab_value, seq, collected_at,
         row_number() OVER (PARTITION BY pseudo_id, lab_code ORDER BY seq DESC) AS rn
  FROM lab_results
  WHERE pseudo_id IS NOT NULL AND lab_value IS NOT NULL AND NOT isnan(lab_value)) WHERE rn = 1
