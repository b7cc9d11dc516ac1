SELECT
    utility_id,
    state,
    city,
    left(zip, 3) || '**' AS zip,
    count(*) AS service_points,
    count(*) < 5 AS at_risk
FROM standardize_service_points
WHERE service_point_id IS NOT NULL
GROUP BY ALL
