SELECT
    count(*) AS summary_rows,
    count(DISTINCT service_point_id) AS service_points,
    favg(total_usage) AS mean_daily_usage,
    max(peak_usage_value) AS highest_peak,
    count(*) = 0 AS is_empty
FROM build_daily_summary
