WITH RECURSIVE links AS (
    SELECT DISTINCT utility_id, meter_id, service_point_id
    FROM (
        SELECT utility_id, meter_id, service_point_id FROM reading_listings
        UNION ALL
        SELECT utility_id, meter_id, service_point_id FROM meter_listings
    )
    WHERE meter_id IS NOT NULL AND service_point_id IS NOT NULL
), reached (utility_id, origin, service_point_id) AS (
    SELECT utility_id, service_point_id, service_point_id FROM links
    UNION
    SELECT r.utility_id, origin, there.service_point_id
    FROM reached r
    JOIN links here ON here.utility_id = r.utility_id AND here.service_point_id = r.service_point_id
    JOIN links there ON there.utility_id = r.utility_id AND there.meter_id = here.meter_id
    WHERE there.service_point_id > origin
), members AS (
    SELECT utility_id, service_point_id, min(origin) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT
        utility_id,
        group_id,
        count(DISTINCT service_point_id) AS group_service_points,
        count(DISTINCT meter_id) AS group_meters
    FROM members
    JOIN links USING (utility_id, service_point_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (utility_id, group_id)
