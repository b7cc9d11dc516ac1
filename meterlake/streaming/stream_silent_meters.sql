WITH reports AS (
    SELECT utility_id, meter_id, max(interval_start_ts) AS last_start
    FROM parsed_readings
    WHERE meter_id IS NOT NULL AND interval_start_ts IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (epoch_us(max(last_start) OVER (PARTITION BY utility_id)) - epoch_us(last_start))
        // 86400000000 AS silent_days,
    silent_days >= 3 AS is_silent
FROM reports
