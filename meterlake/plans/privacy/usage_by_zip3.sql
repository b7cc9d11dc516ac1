SELECT
    zip,
    interval_start_ts::DATE AS usage_date,
    count(DISTINCT utility_id || '/' || service_point_id) AS service_points,
    count(value) AS interval_count,
    round(coalesce(sum(value), 0), 6) AS total_usage,
    max(value) AS peak_usage_value
FROM build_usage_fact
WHERE interval_start_ts IS NOT NULL
GROUP BY ALL
