WITH both_rules AS (
    SELECT *, false AS restated FROM build_daily_summary
    UNION ALL
    SELECT *, true FROM stream_daily_summary
)
SELECT
    bucket_start::DATE AS usage_date,
    utility_id,
    count(*) AS summary_rows,
    sum(interval_count)::BIGINT AS interval_count,
    round(fsum(total_usage), 6) AS total_usage,
    max(peak_usage_value) AS highest_peak,
    restated
FROM both_rules
WHERE restated = (utility_id = 'UTILITY2' AND date_trunc('month', bucket_start) = DATE '2024-02-01')
GROUP BY ALL
