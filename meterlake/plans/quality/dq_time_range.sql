SELECT
    min(interval_start_ts) AS first_start,
    max(interval_start_ts) AS last_start,
    (epoch_us(last_start) - epoch_us(first_start)) // 86400000000 AS span_days,
    count(*) - count(interval_start_ts) AS null_starts,
    count(*) FILTER (interval_start_ts < TIMESTAMP '2020-01-01') AS early_starts
FROM standardize_intervals
