SELECT * EXCLUDE (arrival_seq, drop_date)
FROM service_point_listings
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY utility_id, service_point_id)
