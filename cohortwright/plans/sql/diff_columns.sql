WITH p AS (SELECT DISTINCT pseudo_id, death_date FROM patients),
a AS (SELECT pseudo_id, min({parse:admission_date}) AS first_admission FROM admission_log GROUP BY pseudo_id)
SELECT p.pseudo_id, a.first_admission, {parse:p.death_date} AS death_time,
       date_diff('second', a.first_admission, {parse:p.death_date}) AS survival_s
FROM p LEFT JOIN a USING (pseudo_id)
