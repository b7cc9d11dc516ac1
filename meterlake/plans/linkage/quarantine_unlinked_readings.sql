SELECT
    i.utility_id, i.service_point_id, i.meter_id, interval_start_ts, channel, value,
    CASE
        WHEN m.meter_id IS NULL THEN 'unknown_meter'
        WHEN i.service_point_id IS NULL THEN 'no_service_point'
        ELSE 'unknown_service_point'
    END AS reason
FROM standardize_intervals i
LEFT JOIN standardize_meters m ON m.utility_id = i.utility_id AND m.meter_id = i.meter_id
LEFT JOIN standardize_service_points s
    ON s.utility_id = i.utility_id AND s.service_point_id = i.service_point_id
WHERE m.meter_id IS NULL OR s.service_point_id IS NULL
