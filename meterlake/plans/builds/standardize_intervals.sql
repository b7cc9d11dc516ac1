SELECT * EXCLUDE (drop_date, drop_kind)
FROM linked_readings
QUALIFY arrival_seq = min(arrival_seq) OVER (
    PARTITION BY utility_id, service_point_id, meter_id, interval_start_ts, channel
)
