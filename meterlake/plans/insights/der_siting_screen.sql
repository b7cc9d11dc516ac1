WITH sites AS (
    SELECT
        left(zip, 3) || '**' AS zip,
        utility_id,
        service_point_id,
        count(*) AS day_count,
        round(median(peak_usage_value - pit_usage_value), 6) AS median_swing,
        count(*) FILTER (pit_usage_value < 0) AS export_days
    FROM build_daily_summary
    JOIN standardize_service_points s USING (utility_id, service_point_id)
    WHERE interval_count >= 2 AND peak_usage_ts <> pit_usage_ts AND s.zip IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT
    zip,
    (row_number() OVER (
        PARTITION BY zip ORDER BY median_swing DESC, utility_id, service_point_id
    ))::INT AS site_rank,
    * EXCLUDE (zip)
FROM sites
QUALIFY site_rank <= 5
