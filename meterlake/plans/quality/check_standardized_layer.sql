SELECT
    CASE
        WHEN service_point_id IS NULL THEN 'null_service_point_id'
        ELSE 'duplicate_service_point'
    END AS check_name,
    utility_id,
    service_point_id AS offending_id,
    count(*) AS row_count
FROM standardize_service_points
GROUP BY utility_id, service_point_id
HAVING service_point_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'unknown_meter', utility_id, meter_id, count(*)
FROM standardize_intervals
ANTI JOIN standardize_meters USING (utility_id, meter_id)
GROUP BY utility_id, meter_id
