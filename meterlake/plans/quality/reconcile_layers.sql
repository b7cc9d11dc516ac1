WITH raw AS (
    SELECT utility_id, count(*) AS raw_rows FROM reading_listings GROUP BY utility_id
), fact AS (
    SELECT
        utility_id,
        count(*) AS fact_rows,
        count(*) FILTER (interval_start_ts IS NULL) AS untimed_rows,
        count(interval_start_ts) FILTER (value IS NULL) AS valueless_rows,
        fsum(value) AS fact_usage,
        fsum(value) FILTER (interval_start_ts IS NULL) AS untimed_usage
    FROM build_usage_fact
    GROUP BY utility_id
), summary AS (
    SELECT utility_id, sum(interval_count) AS summarized_rows, fsum(total_usage) AS summary_usage
    FROM build_daily_summary
    GROUP BY utility_id
)
SELECT
    utility_id,
    coalesce(raw_rows, 0) AS raw_rows,
    coalesce(raw_rows - fact_rows, 0) AS duplicate_rows,
    coalesce(fact_rows, 0) AS fact_rows,
    coalesce(untimed_rows, 0) AS untimed_rows,
    coalesce(valueless_rows, 0) AS valueless_rows,
    coalesce(summarized_rows, 0)::BIGINT AS summarized_rows,
    round(coalesce(fact_usage, 0), 6) AS fact_usage,
    round(coalesce(untimed_usage, 0), 6) AS untimed_usage,
    round(coalesce(summary_usage, 0), 6) AS summary_usage
FROM unnest(['UTILITY1', 'UTILITY2']) utilities (utility_id)
LEFT JOIN raw USING (utility_id)
LEFT JOIN fact USING (utility_id)
LEFT JOIN summary USING (utility_id)
