SELECT
    'internal' AS access_level, utility_id, service_point_id,
    house_num, street, house_supp, city, zip, state
FROM standardize_service_points
UNION ALL
SELECT
    unnest(['external', 'INTERNAL']), utility_id, service_point_id,
    CASE WHEN house_num IS NOT NULL THEN '***MASKED***' END,
    CASE WHEN street IS NOT NULL THEN '***MASKED***' END,
    CASE WHEN house_supp IS NOT NULL THEN '***MASKED***' END,
    city, left(zip, 3) || '**', state
FROM standardize_service_points
