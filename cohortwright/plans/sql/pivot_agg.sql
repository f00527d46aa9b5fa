SELECT pseudo_id,
       avg(lab_value) FILTER (WHERE lab_code = 'RKRE;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS creatinine,
       avg(lab_value) FILTER (WHERE lab_code = 'HB;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS hemoglobin,
       avg(lab_value) FILTER (WHERE lab_code = 'NA;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS sodium,
       avg(lab_value) FILTER (WHERE lab_code = 'K;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS potassium,
       avg(lab_value) FILTER (WHERE lab_code = 'GLUC;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS glucose,
       avg(lab_value) FILTER (WHERE lab_code = 'HBA1C;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS hba1c,
       avg(lab_value) FILTER (WHERE lab_code = 'CRP;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS crp,
       avg(lab_value) FILTER (WHERE lab_code = 'LEUK;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS leukocytes,
       avg(lab_value) FILTER (WHERE lab_code = 'TROP;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS troponin,
       avg(lab_value) FILTER (WHERE lab_code = 'ALAT;BL' AND lab_value IS NOT NULL AND isfinite(lab_value)) AS alat
FROM lab_results WHERE pseudo_id IS NOT NULL AND lab_code IN ('RKRE;BL', 'HB;BL', 'NA;BL', 'K;BL', 'GLUC;BL', 'HBA1C;BL', 'CRP;BL', 'LEUK;BL', 'TROP;BL', 'ALAT;BL')
GROUP BY pseudo_id
