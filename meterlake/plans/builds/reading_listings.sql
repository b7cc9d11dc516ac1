-- Every raw reading, still as text, with missing cells as nulls.
SELECT
    arrival_seq,
    drop_date,
    CASE WHEN COLUMNS(* EXCLUDE (arrival_seq, drop_date)) NOT IN (SELECT token FROM missing_tokens)
        THEN COLUMNS(* EXCLUDE (arrival_seq, drop_date)) END
FROM (
    SELECT
        arrival_seq, drop_date, drop_kind, 'UTILITY1' AS utility_id,
        service_delivery_point_id AS service_point_id, meter_id, "timestamp" AS start_text,
        duration AS duration_text, value AS value_text, quality, channel,
        last_update_time, exported_at
    FROM utility1_intervals
    UNION ALL
    SELECT
        arrival_seq, drop_date, drop_kind, 'UTILITY2',
        NULL, meter_id, "timestamp",
        duration, value, quality, channel,
        NULL, NULL
    FROM utility2_intervals
)
