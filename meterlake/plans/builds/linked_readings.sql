-- Every parsed reading with its own service point, or else that of its meter's first listing.
SELECT
    r.utility_id, coalesce(r.service_point_id, m.service_point_id) AS service_point_id, r.meter_id,
    interval_start_ts, duration_seconds, value, quality, channel, last_update_time, exported_at,
    interval_end_ts, arrival_seq, drop_date, drop_kind
FROM parsed_readings r
LEFT JOIN standardize_meters m USING (utility_id, meter_id)
