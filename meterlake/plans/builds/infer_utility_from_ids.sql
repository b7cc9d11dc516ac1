SELECT
    entity,
    utility_id,
    CASE WHEN prefixed THEN 'UTILITY1' ELSE 'UTILITY2' END AS inferred_utility_id,
    count(*) AS row_count
FROM (
    SELECT 'service_points' AS entity, utility_id, service_point_id LIKE 'SP-%' AS prefixed
    FROM standardize_service_points
    UNION ALL
    SELECT 'meters', utility_id, regexp_matches(coalesce(service_point_id, meter_id), '^(SP|MTR)-')
    FROM standardize_meters
    UNION ALL
    SELECT
        'intervals', utility_id, regexp_matches(coalesce(service_point_id, meter_id), '^(SP|MTR)-')
    FROM standardize_intervals
)
GROUP BY ALL
