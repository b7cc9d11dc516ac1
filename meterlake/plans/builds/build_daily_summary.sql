SELECT
    utility_id,
    coalesce(service_point_id, 'UNKNOWN_SERVICE_POINT') AS service_point_id,
    interval_start_ts::DATE::TIMESTAMP AS bucket_start,
    interval_start_ts::DATE + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS bucket_end,
    round(coalesce(sum(value), 0), 6) AS total_usage,
    count(value) AS interval_count,
    max(value) AS peak_usage_value,
    first(interval_start_ts ORDER BY value DESC, arrival_seq) FILTER (value IS NOT NULL)
        AS peak_usage_ts,
    min(value) AS pit_usage_value,
    first(interval_start_ts ORDER BY value, arrival_seq) FILTER (value IS NOT NULL) AS pit_usage_ts
FROM standardize_intervals
WHERE interval_start_ts IS NOT NULL
GROUP BY ALL
