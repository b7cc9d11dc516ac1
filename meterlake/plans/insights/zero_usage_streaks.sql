WITH zero_days AS (
    SELECT
        utility_id,
        service_point_id,
        usage_date,
        usage_date - 1 IS DISTINCT FROM lag(usage_date) OVER (
            PARTITION BY utility_id, service_point_id ORDER BY usage_date
        ) AS starts_run
    FROM observed_days
    WHERE peak_usage_value = 0 AND pit_usage_value = 0
), runs AS (
    SELECT
        *,
        max(usage_date) FILTER (starts_run) OVER (
            PARTITION BY utility_id, service_point_id ORDER BY usage_date
        ) AS first_date
    FROM zero_days
)
SELECT utility_id, service_point_id, first_date, max(usage_date) AS last_date, count(*) AS day_count
FROM runs
GROUP BY ALL
HAVING count(*) >= 3
