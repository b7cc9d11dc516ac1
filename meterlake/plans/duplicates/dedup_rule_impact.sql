WITH kept AS (
    SELECT utility_id, 'keep_all' AS dedup_rule, value FROM linked_readings
    UNION ALL SELECT utility_id, 'keep_first', value FROM standardize_intervals
    UNION ALL SELECT utility_id, 'keep_last', value FROM dedup_last_write_wins
    UNION ALL SELECT utility_id, 'keep_corrected', value FROM dedup_corrected_over_original
    UNION ALL
    SELECT utility_id, 'ignore_channel', arg_min_null(value, arrival_seq)
    FROM linked_readings
    GROUP BY utility_id, service_point_id, meter_id, interval_start_ts
), totals AS (
    SELECT
        utility_id,
        dedup_rule,
        count(*) AS kept_rows,
        max(count(*)) OVER (PARTITION BY utility_id) AS raw_rows,
        round(coalesce(fsum(value), 0), 6) AS total_usage
    FROM kept
    GROUP BY utility_id, dedup_rule
)
SELECT
    utility_id,
    dedup_rule,
    kept_rows,
    100 * (raw_rows - kept_rows) / raw_rows AS dropped_pct,
    total_usage
FROM totals
