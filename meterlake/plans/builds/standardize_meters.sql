SELECT * EXCLUDE (arrival_seq, drop_date)
FROM meter_listings
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY utility_id, meter_id)
