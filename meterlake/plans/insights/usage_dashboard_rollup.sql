SELECT
    (4 - bit_count(grouping(utility_id, usage_month, state, meter_type)))::INT AS detail_level,
    utility_id,
    usage_month,
    state,
    meter_type,
    count(*) AS reading_count,
    count(DISTINCT utility_id || '/' || service_point_id) AS service_points,
    round(coalesce(fsum(value), 0), 6) AS total_usage,
    max(value) AS peak_usage_value
FROM (SELECT *, date_trunc('month', interval_start_ts)::DATE AS usage_month FROM build_usage_fact)
WHERE interval_start_ts IS NOT NULL
GROUP BY ROLLUP (utility_id, usage_month, state, meter_type)
