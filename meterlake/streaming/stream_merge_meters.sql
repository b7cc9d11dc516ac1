SELECT * EXCLUDE (arrival_seq, drop_date), drop_date
FROM meter_listings
WHERE meter_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY utility_id, meter_id ORDER BY drop_date DESC, arrival_seq
)
