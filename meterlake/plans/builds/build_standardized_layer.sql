WITH readings AS (
    SELECT
        *,
        NOT EXISTS (
            SELECT 1 FROM standardize_service_points s WHERE s.service_point_id = i.service_point_id
        ) AS orphan
    FROM standardize_intervals i
)
SELECT
    scope,
    (SELECT count(*) FROM service_point_listings WHERE scope IN (utility_id, 'ALL'))
        AS raw_service_points,
    (SELECT count(*) FROM meter_listings WHERE scope IN (utility_id, 'ALL')) AS raw_meters,
    (SELECT count(*) FROM reading_listings WHERE scope IN (utility_id, 'ALL')) AS raw_intervals,
    (SELECT count(*) FROM standardize_service_points WHERE scope IN (utility_id, 'ALL'))
        AS service_points,
    (SELECT count(*) FROM standardize_meters WHERE scope IN (utility_id, 'ALL')) AS meters,
    count(arrival_seq) AS intervals,
    count(DISTINCT service_point_id) FILTER (orphan) AS orphan_service_point_ids,
    count(*) FILTER (orphan) AS orphan_rows,
    count(arrival_seq) - count(service_point_id) AS unlinked_intervals,
    (
        SELECT count(*) - count(m.service_point_id)
        FROM standardize_meters m
        WHERE scope IN (m.utility_id, 'ALL')
    ) AS unlinked_meters,
    min(interval_start_ts) AS first_start,
    max(interval_start_ts) AS last_start
FROM (VALUES ('UTILITY1'), ('UTILITY2'), ('ALL')) scopes (scope)
LEFT JOIN readings ON scope IN (utility_id, 'ALL')
GROUP BY scope
