WITH c AS {include:build_cohort}
SELECT 'sex' AS column_name, count(sex) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(sex) / count(*) END AS share FROM c
UNION ALL
SELECT 'age' AS column_name, count(age) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(age) / count(*) END AS share FROM c
UNION ALL
SELECT 'smoker' AS column_name, count(smoker) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(smoker) / count(*) END AS share FROM c
UNION ALL
SELECT 'bmi' AS column_name, count(bmi) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(bmi) / count(*) END AS share FROM c
UNION ALL
SELECT 'diabetes' AS column_name, count(diabetes) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(diabetes) / count(*) END AS share FROM c
UNION ALL
SELECT 'systolic' AS column_name, count(systolic) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(systolic) / count(*) END AS share FROM c
UNION ALL
SELECT 'ace' AS column_name, count(ace) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(ace) / count(*) END AS share FROM c
UNION ALL
SELECT 'survival_s' AS column_name, count(survival_s) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(survival_s) / count(*) END AS share FROM c
UNION ALL
SELECT 'beta' AS column_name, count(beta) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(beta) / count(*) END AS share FROM c
UNION ALL
SELECT 'creatinine' AS column_name, count(creatinine) AS non_null, count(*) AS cohort_rows, CASE WHEN count(*) > 0 THEN count(creatinine) / count(*) END AS share FROM c
