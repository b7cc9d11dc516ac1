WITH counted AS (
    SELECT
        'intervals' AS table_name,
        count(*) AS row_count,
        unnest(['service_point_id', 'meter_id', 'interval_start_ts', 'value']) AS column_name,
        unnest([count(service_point_id), count(meter_id), count(interval_start_ts), count(value)])
            AS filled
    FROM standardize_intervals
    UNION ALL
    SELECT
        'meters', count(*), unnest(['meter_id', 'service_point_id']),
        unnest([count(meter_id), count(service_point_id)])
    FROM standardize_meters
    UNION ALL
    SELECT
        'service_points', count(*), unnest(['service_point_id', 'city', 'zip']),
        unnest([count(service_point_id), count(city), count(zip)])
    FROM standardize_service_points
)
SELECT
    table_name,
    column_name,
    row_count - filled AS null_count,
    100 * filled / nullif(row_count, 0) AS filled_pct,
    filled < row_count AS incomplete
FROM counted
