SELECT pseudo_id, admission_id, admission_date, department,
       CASE WHEN admission_date = '' THEN 'empty' ELSE 'unparseable' END AS reason
FROM admission_log
WHERE admission_date IS NOT NULL AND {parse:admission_date} IS NULL
