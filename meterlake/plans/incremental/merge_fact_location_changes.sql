WITH early AS (
    SELECT *
    FROM service_point_listings
    WHERE drop_date < DATE '2024-02-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY utility_id, service_point_id ORDER BY drop_date DESC, arrival_seq
    )
)
SELECT
    utility_id, service_point_id, meter_id, interval_start_ts, channel,
    early.city AS old_city, late.city AS new_city,
    early.state AS old_state, late.state AS new_state,
    left(early.zip, 3) || '**' AS old_zip, left(late.zip, 3) || '**' AS new_zip
FROM standardize_intervals
LEFT JOIN early USING (utility_id, service_point_id)
LEFT JOIN merge_service_points late USING (utility_id, service_point_id)
WHERE [old_city, old_state, old_zip] IS DISTINCT FROM [new_city, new_state, new_zip]
