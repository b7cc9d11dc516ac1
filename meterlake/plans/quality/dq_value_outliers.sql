WITH limits AS (
    SELECT
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence,
        round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence,
        count(*) AS readings
    FROM standardize_intervals
), counted AS (
    SELECT
        *,
        (
            SELECT count(*)
            FROM standardize_intervals
            WHERE value NOT BETWEEN lower_fence AND upper_fence
        ) AS outlier_count
    FROM limits
)
SELECT * EXCLUDE (readings), 100 * outlier_count / nullif(readings, 0) AS outlier_pct
FROM counted
