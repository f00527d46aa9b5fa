WITH first AS (SELECT pseudo_id, min({parse:admission_date}) AS first_admission FROM admission_log GROUP BY 1),
last AS (SELECT pseudo_id, max(event_time) AS last_contact FROM {include:patient_timeline} GROUP BY 1),
followed AS (
  SELECT c.ace, c.beta, c.survival_s IS NOT NULL AS died,
         floor(coalesce(c.survival_s, epoch(last_contact - first_admission)) / 86400) AS day
  FROM {include:build_cohort} c JOIN first USING (pseudo_id) JOIN last USING (pseudo_id)
  WHERE first_admission IS NOT NULL AND coalesce(c.survival_s, 0) >= 0),
grouped AS (SELECT 'ace' AS drug, ace AS given, day, died FROM followed UNION ALL SELECT 'beta', beta, day, died FROM followed),
at_death AS (
  SELECT d.drug, d.given, d.day, count(*) AS at_risk, count(*) FILTER (g.died AND g.day = d.day) AS deaths
  FROM (SELECT DISTINCT drug, given, day FROM grouped WHERE died) d
  JOIN grouped g ON g.drug = d.drug AND g.given IS NOT DISTINCT FROM d.given AND g.day >= d.day
  GROUP BY ALL)
SELECT drug, given, CAST(day AS BIGINT) AS day, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY drug, given ORDER BY day) AS survival
FROM at_death
