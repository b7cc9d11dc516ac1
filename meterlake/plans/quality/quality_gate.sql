WITH shares AS (
    SELECT
        r.utility_id,
        date_trunc('month', drop_date)::DATE AS drop_month,
        unnest(['nulls', 'orphans', 'negatives']) AS metric,
        100 * unnest([
            count(*) FILTER (value IS NULL OR interval_start_ts IS NULL),
            count(*) FILTER (s.service_point_id IS NULL),
            count(*) FILTER (value < 0)
        ]) / count(*) AS current_pct
    FROM linked_readings r
    LEFT JOIN standardize_service_points s
        ON s.utility_id = r.utility_id AND s.service_point_id = r.service_point_id
    GROUP BY 1, 2
), compared AS (
    SELECT
        *,
        lag(current_pct) OVER (PARTITION BY utility_id, metric ORDER BY drop_month) AS previous_pct,
        coalesce(round(current_pct - previous_pct, 10) > 2, false) AS failed
    FROM shares
)
SELECT *, NOT bool_or(failed) OVER (PARTITION BY utility_id, drop_month) AS promoted
FROM compared
