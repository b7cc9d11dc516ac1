SELECT utility_id, count(DISTINCT service_point_id) AS missing_service_points
FROM standardize_intervals
ANTI JOIN standardize_service_points USING (utility_id, service_point_id)
WHERE service_point_id IS NOT NULL
GROUP BY utility_id
