SELECT
    utility_id,
    (row_number() OVER (
        PARTITION BY utility_id ORDER BY round(avg(total_usage), 6), service_point_id
    ))::INT AS usage_rank,
    service_point_id,
    count(*) AS days_with_data,
    avg(total_usage) AS mean_daily_usage,
    min(pit_usage_value) AS lowest_pit
FROM observed_days
GROUP BY utility_id, service_point_id
HAVING count(*) >= 7
QUALIFY usage_rank <= 20
