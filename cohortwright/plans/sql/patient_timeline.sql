WITH events AS (
  SELECT DISTINCT pseudo_id, {parse:death_date} AS event_time, 'death' AS kind, NULL::VARCHAR AS code, NULL::DOUBLE AS value,
         concat_ws('|', coalesce(birth_year, -1), coalesce(birth_month, -1), coalesce(sex, '-'), death_date) AS stored
  FROM patients
  UNION ALL
  SELECT DISTINCT pseudo_id, {parse:admission_date}, 'admission', department, NULL, concat_ws('|', admission_id, admission_date)
  FROM admission_log
  UNION ALL
  SELECT DISTINCT pseudo_id, recorded_at, 'smoking', smoker, NULL, '' FROM smoking_answers
  UNION ALL
  SELECT DISTINCT pseudo_id, recorded_at, 'diagnosis', description, NULL, '' FROM diagnosis_history
  UNION ALL
  SELECT DISTINCT pseudo_id, administered_at, 'drug', atc_code, CASE WHEN isnan(dose_mg) THEN NULL ELSE dose_mg END, ''
  FROM drug_administrations
  UNION ALL
  SELECT DISTINCT pseudo_id, collected_at, 'lab', lab_code, CASE WHEN isnan(lab_value) THEN NULL ELSE lab_value END,
         concat_ws('|', seq, received_at)
  FROM lab_results)
SELECT pseudo_id,
       row_number() OVER (PARTITION BY pseudo_id ORDER BY event_time, kind, code NULLS FIRST, value NULLS FIRST) AS position,
       event_time, kind, code, value
FROM events
WHERE event_time IS NOT NULL AND pseudo_id IN (SELECT pseudo_id FROM patients)
