SELECT DISTINCT pseudo_id, seq, lab_code, CASE WHEN isnan(lab_value) THEN NULL ELSE lab_value END AS lab_value,
       collected_at, received_at
FROM lab_results
