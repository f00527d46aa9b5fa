SELECT pseudo_id, admission_id, admission_date, department FROM admission_log
ORDER BY pseudo_id ASC NULLS LAST, admission_id ASC NULLS LAST, admission_date ASC NULLS LAST
LIMIT 20
