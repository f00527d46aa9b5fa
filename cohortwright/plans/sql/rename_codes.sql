SELECT pseudo_id, seq, CASE lab_code WHEN 'RKRE;BL' THEN 'creatinine' WHEN 'HB;BL' THEN 'hemoglobin' END AS test_name,
       CASE WHEN isnan(lab_value) THEN NULL ELSE lab_value END AS lab_value
FROM lab_results WHERE lab_code IN ('RKRE;BL', 'HB;BL')
