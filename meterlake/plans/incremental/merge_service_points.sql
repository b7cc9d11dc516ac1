SELECT
    * EXCLUDE (arrival_seq, drop_date),
    min(drop_date) OVER (PARTITION BY utility_id, service_point_id) AS first_drop_date,
    drop_date AS last_drop_date
FROM service_point_listings
WHERE service_point_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY utility_id, service_point_id ORDER BY drop_date DESC, arrival_seq
)
