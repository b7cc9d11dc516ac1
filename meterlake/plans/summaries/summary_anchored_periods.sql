WITH bucketed AS (
    SELECT
        *,
        unnest(['billing_week', 'fiscal_quarter', 'fiscal_year']) AS period,
        unnest([INTERVAL 7 DAY, INTERVAL 3 MONTH, INTERVAL 1 YEAR]) AS length,
        unnest([
            date_trunc('week', interval_start_ts - INTERVAL 3 DAY) + INTERVAL 3 DAY,
            date_trunc('quarter', interval_start_ts - INTERVAL 1 MONTH) + INTERVAL 1 MONTH,
            date_trunc('year', interval_start_ts - INTERVAL 1 MONTH) + INTERVAL 1 MONTH
        ]) AS bucket_start
    FROM standardize_intervals
    WHERE interval_start_ts IS NOT NULL
)
SELECT
    period,
    utility_id,
    coalesce(service_point_id, 'UNKNOWN_SERVICE_POINT') AS service_point_id,
    bucket_start,
    bucket_start + length - INTERVAL 1 MICROSECOND AS bucket_end,
    round(coalesce(sum(value), 0), 6) AS total_usage,
    count(value) AS interval_count,
    max(value) AS peak_usage_value,
    first(interval_start_ts ORDER BY value DESC, arrival_seq) FILTER (value IS NOT NULL)
        AS peak_usage_ts,
    min(value) AS pit_usage_value,
    first(interval_start_ts ORDER BY value, arrival_seq) FILTER (value IS NOT NULL) AS pit_usage_ts
FROM bucketed
GROUP BY ALL
