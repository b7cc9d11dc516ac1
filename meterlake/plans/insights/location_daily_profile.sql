WITH months AS (
    SELECT DISTINCT utility_id, service_point_id, date_trunc('month', bucket_start) AS first_day
    FROM build_daily_summary
    WHERE service_point_id <> 'UNKNOWN_SERVICE_POINT'
), calendar AS (
    SELECT
        utility_id,
        service_point_id,
        unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS usage_date
    FROM months
)
SELECT
    utility_id,
    service_point_id,
    usage_date,
    d.interval_count IS NOT NULL AS has_data,
    coalesce(d.interval_count, 0) AS interval_count,
    total_usage,
    peak_usage_value,
    pit_usage_value
FROM calendar
LEFT JOIN observed_days d USING (utility_id, service_point_id, usage_date)
