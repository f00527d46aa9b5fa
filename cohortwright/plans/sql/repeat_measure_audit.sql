SELECT count(*) AS cells FROM (
  SELECT pseudo_id, lab_code, count(*) AS n FROM lab_results
  WHERE pseudo_id IS NOT NULL AND lab_code IN ('RKRE;BL', 'HB;BL') AND lab_value IS NOT NULL AND NOT isnan(lab_value)
  GROUP BY pseudo_id, lab_code) WHERE n > 2
