WITH p AS (SELECT DISTINCT pseudo_id, birth_year, death_date FROM patients),
a AS (SELECT pseudo_id, min({parse:admission_date}) AS first_admission FROM admission_log GROUP BY pseudo_id)
SELECT p.pseudo_id, a.first_admission, {parse:p.death_date} AS death_time,
       CAST(year({parse:p.death_date}) - year(a.first_admission) AS INTEGER) AS years_to_death,
       CAST(year({parse:p.death_date}) - p.birth_year AS INTEGER) AS age_at_death
FROM p LEFT JOIN a USING (pseudo_id)
