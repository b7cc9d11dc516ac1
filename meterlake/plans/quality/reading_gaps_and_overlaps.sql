WITH spans AS (
    SELECT
        *,
        max(interval_end_ts) OVER (
            PARTITION BY utility_id, meter_id, channel
            ORDER BY interval_start_ts, arrival_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered
    FROM standardize_intervals
    WHERE meter_id IS NOT NULL
        AND interval_start_ts >= TIMESTAMP '2020-01-01'
        AND interval_end_ts > interval_start_ts
)
SELECT
    utility_id,
    arrival_seq,
    meter_id,
    channel,
    CASE WHEN interval_start_ts > covered THEN 'gap' ELSE 'overlap' END AS kind,
    CASE WHEN kind = 'gap' THEN covered ELSE interval_start_ts END AS from_ts,
    CASE WHEN kind = 'gap' THEN interval_start_ts ELSE least(covered, interval_end_ts) END AS to_ts,
    (epoch_us(to_ts) - epoch_us(from_ts)) / 1e6 AS length_seconds
FROM spans
WHERE interval_start_ts <> covered
