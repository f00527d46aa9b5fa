WITH p AS (SELECT DISTINCT pseudo_id, birth_year FROM patients),
a AS (SELECT pseudo_id, min({parse:admission_date}) AS first_admission FROM admission_log GROUP BY pseudo_id)
SELECT p.pseudo_id, p.birth_year, a.first_admission,
       CAST(year(a.first_admission) - p.birth_year AS INTEGER) AS age
FROM p LEFT JOIN a USING (pseudo_id)
