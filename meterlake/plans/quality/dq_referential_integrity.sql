WITH readings AS (
    SELECT
        meter_id,
        service_point_id,
        EXISTS (SELECT 1 FROM standardize_meters m WHERE m.meter_id = i.meter_id) AS meter_known,
        EXISTS (
            SELECT 1 FROM standardize_service_points s WHERE s.service_point_id = i.service_point_id
        ) AS place_known
    FROM standardize_intervals i
)
SELECT
    count(DISTINCT meter_id) FILTER (NOT meter_known) AS orphan_meter_ids,
    count(DISTINCT service_point_id) FILTER (NOT place_known) AS orphan_service_point_ids,
    count(*) FILTER (NOT place_known) AS orphan_rows,
    count(*) AS total_rows,
    count(*) FILTER (place_known) AS ready_rows,
    100 * ready_rows / nullif(total_rows, 0) AS ready_pct
FROM readings
