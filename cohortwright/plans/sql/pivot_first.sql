WITH r AS (SELECT pseudo_id, lab_code, seq, CASE WHEN isnan(lab_value) THEN NULL ELSE lab_value END AS v
           FROM lab_results WHERE pseudo_id IS NOT NULL AND lab_code IN ('RKRE;BL', 'HB;BL')),
f AS (SELECT pseudo_id, lab_code, v FROM (
        SELECT pseudo_id, lab_code, v, row_number() OVER (PARTITION BY pseudo_id, lab_code ORDER BY seq) AS rn
        FROM r WHERE v IS NOT NULL) WHERE rn = 1)
SELECT k.pseudo_id, c.v AS creatinine, h.v AS hemoglobin
FROM (SELECT DISTINCT pseudo_id FROM r) k
LEFT JOIN f c ON c.pseudo_id = k.pseudo_id AND c.lab_code = 'RKRE;BL'
LEFT JOIN f h ON h.pseudo_id = k.pseudo_id AND h.lab_code = 'HB;BL'
