-- The plausible energy readings of the utility that reads its meters hourly or finer.
SELECT service_point_id, interval_start_ts, value
FROM standardize_intervals
WHERE utility_id = 'UTILITY1'
    AND service_point_id IS NOT NULL
    AND value < 99999
    AND interval_start_ts >= TIMESTAMP '2020-01-01'
    AND channel ILIKE 'KWH%'
