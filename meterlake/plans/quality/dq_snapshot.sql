-- Each section's rows as JSON objects, which lets one expression unpivot them all.
WITH section_rows (section, subject, figures) AS (
    SELECT 'layer_counts', layer || '.' || utility_id, to_json({'row_count': row_count})
    FROM dq_layer_counts
    UNION ALL SELECT 'duplicate_rate', 'ALL', to_json(t) FROM dq_duplicate_rate t
    UNION ALL SELECT 'referential_integrity', 'ALL', to_json(t) FROM dq_referential_integrity t
    UNION ALL
    SELECT 'orphans_by_utility', utility_id, to_json(struct_pack(missing_service_points))
    FROM dq_orphans_by_utility
    UNION ALL
    SELECT
        'completeness', table_name || '.' || column_name,
        to_json(struct_pack(null_count, filled_pct, incomplete))
    FROM dq_completeness
    UNION ALL SELECT 'value_profile', 'ALL', to_json(t) FROM dq_value_profile t
    UNION ALL SELECT 'value_outliers', 'ALL', to_json(t) FROM dq_value_outliers t
    UNION ALL SELECT 'time_range', 'ALL', to_json(t) FROM dq_time_range t
    UNION ALL SELECT 'summary_sanity', 'ALL', to_json(t) FROM dq_summary_sanity t
    UNION ALL SELECT 'issues', issue, to_json(struct_pack(observed, threshold)) FROM dq_issues
), metrics AS (
    SELECT *, unnest(json_keys(figures)) AS metric FROM section_rows
)
SELECT
    section,
    subject,
    metric,
    CASE json_type(figures, metric)
        WHEN 'VARCHAR' THEN epoch((figures ->> metric)::TIMESTAMP)
        WHEN 'BOOLEAN' THEN (figures ->> metric)::BOOLEAN::DOUBLE
        ELSE (figures ->> metric)::DOUBLE
    END AS metric_value
FROM metrics
