SELECT pseudo_id,
       count(*) FILTER (WHERE lab_code = 'RKRE;BL' AND lab_value IS NOT NULL AND NOT isnan(lab_value)) AS creatinine_n,
       count(*) FILTER (WHERE lab_code = 'HB;BL' AND lab_value IS NOT NULL AND NOT isnan(lab_value)) AS hemoglobin_n,
       count(*) FILTER (WHERE lab_code = 'GLUC;BL' AND lab_value IS NOT NULL AND NOT isnan(lab_value)) AS glucose_n
FROM lab_results WHERE pseudo_id IS NOT NULL AND lab_code IN ('RKRE;BL', 'HB;BL', 'GLUC;BL')
GROUP BY pseudo_id
