SELECT
    check_name,
    count(row_count) = 0 AS passed,
    count(row_count) AS violations,
    coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM unnest(['null_service_point_id', 'duplicate_service_point', 'unknown_meter'])
    checks (check_name)
LEFT JOIN check_standardized_layer USING (check_name)
GROUP BY check_name
