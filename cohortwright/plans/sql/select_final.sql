SELECT pseudo_id, sex, birth_year FROM patients
