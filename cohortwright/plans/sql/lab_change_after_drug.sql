WITH starts AS (
  SELECT pseudo_id, atc_code, min(administered_at) AS start
  FROM drug_administrations WHERE pseudo_id IS NOT NULL AND atc_code <> 'NA' GROUP BY ALL),
near AS (
  SELECT DISTINCT s.*, l.lab_code, l.seq, l.lab_value, l.collected_at, l.collected_at > s.start AS later
  FROM starts s JOIN lab_results l USING (pseudo_id) WHERE isfinite(l.lab_value) AND l.collected_at IS NOT NULL),
closest AS (
  SELECT * FROM near
  QUALIFY row_number() OVER (
    PARTITION BY pseudo_id, atc_code, lab_code, later
    ORDER BY CASE WHEN later THEN collected_at END, CASE WHEN later THEN seq END, collected_at DESC, seq DESC) = 1),
pairs AS (
  SELECT b.atc_code, b.lab_code, b.lab_value AS before, a.lab_value AS after
  FROM closest b JOIN closest a USING (pseudo_id, atc_code, lab_code)
  WHERE NOT b.later AND a.later
    AND b.collected_at >= b.start - INTERVAL 365 DAYS AND a.collected_at <= a.start + INTERVAL 365 DAYS)
SELECT atc_code, lab_code, count(*) AS patients, avg(before) AS mean_before, avg(after) AS mean_after,
       count(*) FILTER (after > before) AS rose, count(*) FILTER (after < before) AS fell
FROM pairs GROUP BY ALL
