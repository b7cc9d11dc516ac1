SELECT * EXCLUDE (drop_kind), dense_rank() OVER (reading ORDER BY drop_date) AS drop_count
FROM linked_readings
WINDOW reading AS (PARTITION BY utility_id, service_point_id, meter_id, interval_start_ts, channel)
QUALIFY row_number() OVER (reading ORDER BY drop_date DESC, arrival_seq) = 1
