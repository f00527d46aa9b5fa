WITH r AS (SELECT pseudo_id, lab_code, seq, CASE WHEN isnan(lab_value) THEN NULL ELSE lab_value END AS v
           FROM lab_results WHERE pseudo_id IS NOT NULL AND lab_code IN ('RKRE;BL', 'XYZ;BL')),
last AS (SELECT pseudo_id, v FROM (
           SELECT pseudo_id, v, row_number() OVER (PARTITION BY pseudo_id ORDER BY seq DESC) AS rn
           FROM r WHERE lab_code = 'RKRE;BL' AND v IS NOT NULL) WHERE rn = 1)
SELECT k.pseudo_id, last.v AS creatinine, CAST(NULL AS DOUBLE) AS xyz
FROM (SELECT DISTINCT pseudo_id FROM r) k LEFT JOIN last USING (pseudo_id)
