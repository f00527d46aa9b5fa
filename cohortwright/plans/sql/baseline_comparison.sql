WITH cohort AS (SELECT * FROM {include:build_cohort}),
features AS (
  SELECT 'sex' AS feature, ace, beta, sex::DOUBLE AS value FROM cohort
  UNION ALL
  SELECT 'age' AS feature, ace, beta, age::DOUBLE AS value FROM cohort
  UNION ALL
  SELECT 'smoker' AS feature, ace, beta, smoker::DOUBLE AS value FROM cohort
  UNION ALL
  SELECT 'bmi' AS feature, ace, beta, bmi::DOUBLE AS value FROM cohort
  UNION ALL
  SELECT 'diabetes' AS feature, ace, beta, diabetes::DOUBLE AS value FROM cohort
  UNION ALL
  SELECT 'systolic' AS feature, ace, beta, systolic::DOUBLE AS value FROM cohort
  UNION ALL
  SELECT 'creatinine' AS feature, ace, beta, creatinine::DOUBLE AS value FROM cohort
  UNION ALL
  SELECT 'ace' AS feature, ace, beta, ace::DOUBLE AS value FROM cohort
  UNION ALL
  SELECT 'beta' AS feature, ace, beta, beta::DOUBLE AS value FROM cohort
),
used AS (
  SELECT 'ace' AS drug, ace AS given, feature, value FROM features WHERE feature <> 'ace'
  UNION ALL
  SELECT 'beta', beta, feature, value FROM features WHERE feature <> 'beta'),
figures AS (
  SELECT drug, feature,
         count(value) FILTER (given = 1 AND isfinite(value)) AS n_given,
         avg(value) FILTER (given = 1 AND isfinite(value)) AS mean_given,
         stddev_samp(value) FILTER (given = 1 AND isfinite(value)) AS sd_given,
         count(value) FILTER (given = 0 AND isfinite(value)) AS n_not,
         avg(value) FILTER (given = 0 AND isfinite(value)) AS mean_not,
         stddev_samp(value) FILTER (given = 0 AND isfinite(value)) AS sd_not
  FROM used GROUP BY drug, feature)
SELECT *, (mean_given - mean_not) / nullif(sqrt((sd_given * sd_given + sd_not * sd_not) / 2), 0) AS difference
FROM figures
