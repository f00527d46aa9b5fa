WITH rows_used AS (
  SELECT DISTINCT pseudo_id, CASE WHEN atc_code IN ({ace_codes}) THEN 'ace' ELSE 'beta' END AS drug,
         atc_code, administered_at, dose_mg
  FROM drug_administrations
  WHERE pseudo_id IS NOT NULL AND atc_code IN ({ace_codes}, {beta_codes})),
gaps AS (
  SELECT *, CASE WHEN administered_at <= lag(administered_at) OVER w + INTERVAL 30 DAYS THEN 0 ELSE 1 END AS opens
  FROM rows_used WINDOW w AS (PARTITION BY pseudo_id, drug ORDER BY administered_at)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY pseudo_id, drug ORDER BY administered_at ROWS UNBOUNDED PRECEDING) AS episode FROM gaps)
SELECT pseudo_id, drug, episode, min(administered_at) AS started_at, max(administered_at) AS ended_at, count(*) AS administrations
FROM numbered GROUP BY ALL
