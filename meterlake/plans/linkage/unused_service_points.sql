SELECT
    utility_id,
    service_point_id,
    city,
    left(zip, 3) || '**' AS zip,
    (
        SELECT count(*)
        FROM standardize_meters m
        WHERE m.utility_id = s.utility_id AND m.service_point_id = s.service_point_id
    ) AS listed_meters
FROM standardize_service_points s
ANTI JOIN standardize_intervals USING (utility_id, service_point_id)
WHERE service_point_id IS NOT NULL
