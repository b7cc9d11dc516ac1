SELECT
    utility_id, service_point_id, meter_id, interval_start_ts, channel,
    count(*) AS copies,
    count(DISTINCT value) + (count(value) < count(*))::INT AS distinct_values,
    distinct_values > 1 AS is_conflict,
    min(value) AS min_value,
    max(value) AS max_value,
    arg_min_null(value, arrival_seq) AS first_value,
    arg_max_null(value, arrival_seq) AS last_value
FROM linked_readings
GROUP BY utility_id, service_point_id, meter_id, interval_start_ts, channel
HAVING count(*) > 1
