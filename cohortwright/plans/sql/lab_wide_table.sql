WITH r AS (SELECT pseudo_id, lab_code, seq, CASE WHEN isnan(lab_value) THEN NULL ELSE lab_value END AS v
           FROM lab_results WHERE pseudo_id IS NOT NULL AND lab_code IN ('RKRE;BL', 'HB;BL', 'GLUC;BL', 'HBA1C;BL', 'CRP;BL')),
l AS (SELECT pseudo_id, lab_code, v FROM (
        SELECT pseudo_id, lab_code, v, row_number() OVER (PARTITION BY pseudo_id, lab_code ORDER BY seq DESC) AS rn
        FROM r WHERE v IS NOT NULL) WHERE rn = 1)
SELECT k.pseudo_id,
       max(v) FILTER (WHERE lab_code = 'RKRE;BL') AS creatinine,
       max(v) FILTER (WHERE lab_code = 'HB;BL') AS hemoglobin,
       max(v) FILTER (WHERE lab_code = 'GLUC;BL') AS glucose,
       max(v) FILTER (WHERE lab_code = 'HBA1C;BL') AS hba1c,
       max(v) FILTER (WHERE lab_code = 'CRP;BL') AS crp
FROM (SELECT DISTINCT pseudo_id FROM r) k LEFT JOIN l USING (pseudo_id)
GROUP BY k.pseudo_id
