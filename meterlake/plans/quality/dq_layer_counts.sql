WITH layer_rows AS (
    SELECT 'service_points' AS layer, utility_id FROM standardize_service_points
    UNION ALL SELECT 'meters', utility_id FROM standardize_meters
    UNION ALL SELECT 'intervals', utility_id FROM standardize_intervals
    UNION ALL SELECT 'product', utility_id FROM build_usage_fact
    UNION ALL SELECT 'experience', utility_id FROM build_daily_summary
), cells AS (
    SELECT layer, unnest(['UTILITY1', 'UTILITY2', 'ALL']) AS utility_id
    FROM unnest(['service_points', 'meters', 'intervals', 'product', 'experience']) layers (layer)
)
SELECT
    c.layer,
    c.utility_id,
    count(r.layer) FILTER (c.utility_id IN (r.utility_id, 'ALL')) AS row_count
FROM cells c
LEFT JOIN layer_rows r ON r.layer = c.layer
GROUP BY c.layer, c.utility_id
