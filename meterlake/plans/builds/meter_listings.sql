-- Every raw meter row in model columns, with missing cells as nulls.
SELECT
    arrival_seq,
    drop_date,
    CASE WHEN COLUMNS(* EXCLUDE (arrival_seq, drop_date)) NOT IN (SELECT token FROM missing_tokens)
        THEN COLUMNS(* EXCLUDE (arrival_seq, drop_date)) END
FROM (
    SELECT
        arrival_seq, drop_date, 'UTILITY1' AS utility_id, meter_id, meter_id AS serial_number,
        meter_type, meter_category, NULL AS service_point_id,
        NULL AS installed_at, NULL AS removed_at, NULL AS created_at, NULL AS updated_at
    FROM utility1_meters
    UNION ALL
    SELECT
        arrival_seq, drop_date, 'UTILITY2', meter_id, meter_number,
        meter_type, meter_channel, premise_id,
        installed_at, removed_at, created, updated
    FROM utility2_meters
)
