SELECT pseudo_id, birth_year, coalesce(birth_month, 0) AS birth_month, coalesce(sex, 'Onbekend') AS sex, death_date
FROM patients
