SELECT
    i.utility_id, i.service_point_id, i.meter_id, interval_start_ts, interval_end_ts,
    duration_seconds, value, channel, quality,
    city, zip, state, street, house_num, house_supp,
    last_update_time, exported_at,
    serial_number, meter_type, meter_category, m.service_point_id AS service_point_id_meter,
    m.installed_at, m.removed_at, m.created_at, m.updated_at,
    service_point_number, s.installed_at AS installed_at_sp, s.removed_at AS removed_at_sp,
    s.created_at AS created_at_sp, s.updated_at AS updated_at_sp
FROM standardize_intervals i
LEFT JOIN standardize_meters m ON m.utility_id = i.utility_id AND m.meter_id = i.meter_id
LEFT JOIN standardize_service_points s
    ON s.utility_id = i.utility_id AND s.service_point_id = i.service_point_id
