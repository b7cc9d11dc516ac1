SELECT
    r.utility_id,
    drop_date,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value = 0) AS zero_values,
    count(*) FILTER (value < 0) AS negative_values,
    count(*) FILTER (interval_start_ts IS NULL) AS null_starts,
    count(*) FILTER (interval_start_ts < TIMESTAMP '2020-01-01') AS early_starts,
    count(*) FILTER (s.service_point_id IS NULL) AS orphan_rows,
    min(value) AS min_value,
    max(value) AS max_value
FROM linked_readings r
LEFT JOIN standardize_service_points s
    ON s.utility_id = r.utility_id AND s.service_point_id = r.service_point_id
GROUP BY ALL
