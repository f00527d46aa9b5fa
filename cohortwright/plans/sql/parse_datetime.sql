SELECT pseudo_id, admission_id, {parse:admission_date} AS admission_date, department FROM admission_log
