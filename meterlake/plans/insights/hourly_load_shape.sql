SELECT
    service_point_id,
    hour(interval_start_ts)::INT AS hour_of_day,
    count(DISTINCT interval_start_ts::DATE) AS day_count,
    round(sum(value), 6) / day_count AS mean_usage
FROM energy_readings
GROUP BY 1, 2
