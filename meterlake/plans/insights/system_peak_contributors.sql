WITH peaks AS (
    SELECT
        date_trunc('month', interval_start_ts)::DATE AS usage_month,
        date_trunc('hour', interval_start_ts) AS peak_hour,
        round(sum(value), 6) AS system_usage
    FROM energy_readings
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY usage_month ORDER BY system_usage DESC, peak_hour) = 1
)
SELECT
    usage_month,
    (row_number() OVER (
        PARTITION BY usage_month ORDER BY round(sum(value), 6) DESC, service_point_id
    ))::INT AS usage_rank,
    peak_hour,
    system_usage,
    service_point_id,
    round(sum(value), 6) AS location_usage
FROM peaks
JOIN energy_readings ON date_trunc('hour', interval_start_ts) = peak_hour
GROUP BY usage_month, peak_hour, system_usage, service_point_id
QUALIFY usage_rank <= 10
