WITH quartiles AS (
    SELECT
        utility_id, service_point_id, meter_id, interval_start_ts, channel, value,
        quantile_cont(value, 0.25) OVER series AS q1,
        quantile_cont(value, 0.75) OVER series AS q3
    FROM standardize_intervals
    WHERE meter_id IS NOT NULL AND value IS NOT NULL
    WINDOW series AS (PARTITION BY utility_id, meter_id, channel)
)
SELECT
    * EXCLUDE (q1, q3),
    round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence,
    round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence
FROM quartiles
WHERE value NOT BETWEEN lower_fence AND upper_fence
