SELECT
    min(value) AS min_value,
    max(value) AS max_value,
    favg(value) AS mean_value,
    median(value) AS median_value,
    count(*) FILTER (value = 0) AS zero_count,
    100 * zero_count / nullif(count(*), 0) AS zero_pct,
    count(*) FILTER (value < 0) AS negative_count
FROM standardize_intervals
