SELECT
    * EXCLUDE (drop_date, drop_kind),
    drop_kind IS NOT DISTINCT FROM 'corrected' AS is_corrected,
    arg_min_null(value, arrival_seq) OVER reading AS first_value
FROM linked_readings
WINDOW reading AS (PARTITION BY utility_id, service_point_id, meter_id, interval_start_ts, channel)
QUALIFY arrival_seq = coalesce(
    max(arrival_seq) FILTER (drop_kind = 'corrected') OVER reading, min(arrival_seq) OVER reading
)
