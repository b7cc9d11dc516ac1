WITH first_readings AS (
    SELECT
        *,
        (row_number() OVER (ORDER BY utility_id, arrival_seq))::INT AS row_position,
        count(*) OVER () AS total_rows
    FROM standardize_intervals
    QUALIFY row_position <= 5
)
SELECT row_position, f.*, total_rows
FROM first_readings r
JOIN build_usage_fact f
    ON (r.utility_id, r.service_point_id, r.meter_id, r.interval_start_ts, r.channel)
        IS NOT DISTINCT FROM
        (f.utility_id, f.service_point_id, f.meter_id, f.interval_start_ts, f.channel)
