WITH known AS (
    SELECT utility_id, service_point_id, min(drop_date) AS released_on
    FROM service_point_listings
    GROUP BY ALL
), arrivals AS (
    SELECT
        utility_id, service_point_id, meter_id, interval_start_ts, channel,
        arg_min(drop_date, arrival_seq) AS held_on
    FROM linked_readings
    WHERE service_point_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (released_on - held_on)::INT AS days_held
FROM arrivals
LEFT JOIN known USING (utility_id, service_point_id)
WHERE released_on IS NULL OR released_on > held_on
