SELECT pseudo_id, lab_code, count(*) AS n_values,
       regr_slope(lab_value, date_diff('microsecond', TIMESTAMP '1970-01-01 00:00:00', collected_at) / 86400000000.0) AS slope_per_day
FROM lab_results
WHERE pseudo_id IS NOT NULL AND collected_at IS NOT NULL AND lab_value IS NOT NULL AND isfinite(lab_value)
GROUP BY pseudo_id, lab_code
