WITH r AS (SELECT pseudo_id, lab_code, seq, CASE WHEN isnan(lab_value) THEN NULL ELSE lab_value END AS v
           FROM lab_results WHERE pseudo_id IS NOT NULL AND lab_code IN ('RKRE;BL', 'HB;BL', 'NA;BL', 'K;BL', 'GLUC;BL', 'HBA1C;BL', 'CRP;BL', 'LEUK;BL', 'TROP;BL', 'ALAT;BL', 'RKRE;UR'))
SELECT pseudo_id,
       count(*) FILTER (WHERE lab_code = 'RKRE;BL' AND v IS NOT NULL) AS creatinine_count,
       avg(v) FILTER (WHERE lab_code = 'RKRE;BL' AND v IS NOT NULL AND isfinite(v)) AS creatinine_mean,
       min(v) FILTER (WHERE lab_code = 'RKRE;BL' AND v IS NOT NULL AND isfinite(v)) AS creatinine_min,
       max(v) FILTER (WHERE lab_code = 'RKRE;BL' AND v IS NOT NULL AND isfinite(v)) AS creatinine_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'RKRE;BL' AND v IS NOT NULL) AS creatinine_last,
       count(*) FILTER (WHERE lab_code = 'HB;BL' AND v IS NOT NULL) AS hemoglobin_count,
       avg(v) FILTER (WHERE lab_code = 'HB;BL' AND v IS NOT NULL AND isfinite(v)) AS hemoglobin_mean,
       min(v) FILTER (WHERE lab_code = 'HB;BL' AND v IS NOT NULL AND isfinite(v)) AS hemoglobin_min,
       max(v) FILTER (WHERE lab_code = 'HB;BL' AND v IS NOT NULL AND isfinite(v)) AS hemoglobin_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'HB;BL' AND v IS NOT NULL) AS hemoglobin_last,
       count(*) FILTER (WHERE lab_code = 'NA;BL' AND v IS NOT NULL) AS sodium_count,
       avg(v) FILTER (WHERE lab_code = 'NA;BL' AND v IS NOT NULL AND isfinite(v)) AS sodium_mean,
       min(v) FILTER (WHERE lab_code = 'NA;BL' AND v IS NOT NULL AND isfinite(v)) AS sodium_min,
       max(v) FILTER (WHERE lab_code = 'NA;BL' AND v IS NOT NULL AND isfinite(v)) AS sodium_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'NA;BL' AND v IS NOT NULL) AS sodium_last,
       count(*) FILTER (WHERE lab_code = 'K;BL' AND v IS NOT NULL) AS potassium_count,
       avg(v) FILTER (WHERE lab_code = 'K;BL' AND v IS NOT NULL AND isfinite(v)) AS potassium_mean,
       min(v) FILTER (WHERE lab_code = 'K;BL' AND v IS NOT NULL AND isfinite(v)) AS potassium_min,
       max(v) FILTER (WHERE lab_code = 'K;BL' AND v IS NOT NULL AND isfinite(v)) AS potassium_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'K;BL' AND v IS NOT NULL) AS potassium_last,
       count(*) FILTER (WHERE lab_code = 'GLUC;BL' AND v IS NOT NULL) AS glucose_count,
       avg(v) FILTER (WHERE lab_code = 'GLUC;BL' AND v IS NOT NULL AND isfinite(v)) AS glucose_mean,
       min(v) FILTER (WHERE lab_code = 'GLUC;BL' AND v IS NOT NULL AND isfinite(v)) AS glucose_min,
       max(v) FILTER (WHERE lab_code = 'GLUC;BL' AND v IS NOT NULL AND isfinite(v)) AS glucose_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'GLUC;BL' AND v IS NOT NULL) AS glucose_last,
       count(*) FILTER (WHERE lab_code = 'HBA1C;BL' AND v IS NOT NULL) AS hba1c_count,
       avg(v) FILTER (WHERE lab_code = 'HBA1C;BL' AND v IS NOT NULL AND isfinite(v)) AS hba1c_mean,
       min(v) FILTER (WHERE lab_code = 'HBA1C;BL' AND v IS NOT NULL AND isfinite(v)) AS hba1c_min,
       max(v) FILTER (WHERE lab_code = 'HBA1C;BL' AND v IS NOT NULL AND isfinite(v)) AS hba1c_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'HBA1C;BL' AND v IS NOT NULL) AS hba1c_last,
       count(*) FILTER (WHERE lab_code = 'CRP;BL' AND v IS NOT NULL) AS crp_count,
       avg(v) FILTER (WHERE lab_code = 'CRP;BL' AND v IS NOT NULL AND isfinite(v)) AS crp_mean,
       min(v) FILTER (WHERE lab_code = 'CRP;BL' AND v IS NOT NULL AND isfinite(v)) AS crp_min,
       max(v) FILTER (WHERE lab_code = 'CRP;BL' AND v IS NOT NULL AND isfinite(v)) AS crp_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'CRP;BL' AND v IS NOT NULL) AS crp_last,
       count(*) FILTER (WHERE lab_code = 'LEUK;BL' AND v IS NOT NULL) AS leukocytes_count,
       avg(v) FILTER (WHERE lab_code = 'LEUK;BL' AND v IS NOT NULL AND isfinite(v)) AS leukocytes_mean,
       min(v) FILTER (WHERE lab_code = 'LEUK;BL' AND v IS NOT NULL AND isfinite(v)) AS leukocytes_min,
       max(v) FILTER (WHERE lab_code = 'LEUK;BL' AND v IS NOT NULL AND isfinite(v)) AS leukocytes_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'LEUK;BL' AND v IS NOT NULL) AS leukocytes_last,
       count(*) FILTER (WHERE lab_code = 'TROP;BL' AND v IS NOT NULL) AS troponin_count,
       avg(v) FILTER (WHERE lab_code = 'TROP;BL' AND v IS NOT NULL AND isfinite(v)) AS troponin_mean,
       min(v) FILTER (WHERE lab_code = 'TROP;BL' AND v IS NOT NULL AND isfinite(v)) AS troponin_min,
       max(v) FILTER (WHERE lab_code = 'TROP;BL' AND v IS NOT NULL AND isfinite(v)) AS troponin_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'TROP;BL' AND v IS NOT NULL) AS troponin_last,
       count(*) FILTER (WHERE lab_code = 'ALAT;BL' AND v IS NOT NULL) AS alat_count,
       avg(v) FILTER (WHERE lab_code = 'ALAT;BL' AND v IS NOT NULL AND isfinite(v)) AS alat_mean,
       min(v) FILTER (WHERE lab_code = 'ALAT;BL' AND v IS NOT NULL AND isfinite(v)) AS alat_min,
       max(v) FILTER (WHERE lab_code = 'ALAT;BL' AND v IS NOT NULL AND isfinite(v)) AS alat_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'ALAT;BL' AND v IS NOT NULL) AS alat_last,
       count(*) FILTER (WHERE lab_code = 'RKRE;UR' AND v IS NOT NULL) AS urine_creatinine_count,
       avg(v) FILTER (WHERE lab_code = 'RKRE;UR' AND v IS NOT NULL AND isfinite(v)) AS urine_creatinine_mean,
       min(v) FILTER (WHERE lab_code = 'RKRE;UR' AND v IS NOT NULL AND isfinite(v)) AS urine_creatinine_min,
       max(v) FILTER (WHERE lab_code = 'RKRE;UR' AND v IS NOT NULL AND isfinite(v)) AS urine_creatinine_max,
       arg_max(v, seq) FILTER (WHERE lab_code = 'RKRE;UR' AND v IS NOT NULL) AS urine_creatinine_last
FROM r GROUP BY pseudo_id
