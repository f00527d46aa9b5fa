SELECT lab_code, CAST(year(collected_at) AS INTEGER) AS collect_year, count(*) AS results,
       count(*) FILTER (WHERE date_diff('microsecond', collected_at, received_at) > 604800000000) AS late_results,
       CAST(floor(max(date_diff('microsecond', collected_at, received_at)) / 1000000.0) AS BIGINT) AS max_delay_s
FROM lab_results WHERE collected_at IS NOT NULL
GROUP BY lab_code, year(collected_at)
