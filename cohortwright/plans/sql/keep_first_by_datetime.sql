SELECT pseudo_id, admission_id, admission_date, department FROM (
  SELECT pseudo_id, admission_id, {parse:admission_date} AS admission_date, department,
         row_number() OVER (PARTITION BY pseudo_id ORDER BY {parse:admission_date} ASC NULLS LAST,
                            admission_id ASC NULLS LAST) AS rn
  FROM admission_log WHERE pseudo_id IS NOT NULL) WHERE rn = 1
