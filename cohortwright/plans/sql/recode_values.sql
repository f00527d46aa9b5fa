SELECT pseudo_id, birth_year, birth_month,
       CAST(CASE sex WHEN 'Man' THEN 0 WHEN 'Vrouw' THEN 1 END AS INTEGER) AS sex, death_date
FROM patients
