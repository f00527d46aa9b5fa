SELECT pseudo_id, lab_code, CASE WHEN isnan(lab_value) THEN NULL ELSE lab_value END AS lab_value FROM lab_results
