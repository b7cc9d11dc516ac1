WITH mentions AS (
    SELECT utility_id, service_point_id, false AS is_meter, value, interval_start_ts
    FROM standardize_intervals
    UNION ALL
    SELECT utility_id, service_point_id, true, NULL, NULL FROM standardize_meters
)
SELECT
    utility_id,
    service_point_id,
    count(*) FILTER (is_meter) AS listed_meters,
    count(*) FILTER (NOT is_meter) AS reading_count,
    round(coalesce(sum(value), 0), 6) AS total_usage,
    min(interval_start_ts) AS first_start,
    max(interval_start_ts) AS last_start
FROM mentions
ANTI JOIN standardize_service_points USING (utility_id, service_point_id)
WHERE service_point_id IS NOT NULL
GROUP BY utility_id, service_point_id
