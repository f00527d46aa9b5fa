WITH a AS (
  SELECT DISTINCT pseudo_id, admission_id, {parse:admission_date} AS d FROM admission_log
  WHERE {parse:admission_date} IS NOT NULL AND pseudo_id IN (SELECT pseudo_id FROM patients)),
r AS (SELECT pseudo_id, d, row_number() OVER (PARTITION BY pseudo_id ORDER BY d, admission_id) AS rn FROM a),
f AS (SELECT pseudo_id, d AS first_admission FROM r WHERE rn = 1),
n AS (SELECT pseudo_id, min(d) AS next_admission FROM r WHERE rn > 1 GROUP BY pseudo_id)
SELECT f.pseudo_id, f.first_admission, n.next_admission,
       CAST(CASE WHEN n.next_admission <= f.first_admission + INTERVAL 30 DAY THEN 1 ELSE 0 END AS INTEGER) AS readmitted_30d
FROM f LEFT JOIN n USING (pseudo_id)
