SELECT issue, observed::DOUBLE AS observed, threshold::DOUBLE AS threshold
FROM (
    SELECT 'missing_service_points', orphan_service_point_ids, 0 FROM dq_referential_integrity
    UNION ALL SELECT 'duplicate_readings', duplicate_pct, 50 FROM dq_duplicate_rate
    UNION ALL SELECT 'negative_values', negative_count, 0 FROM dq_value_profile
) rules (issue, observed, threshold)
WHERE observed > threshold
