WITH evidence AS (
    SELECT
        utility_id,
        meter_id,
        last(service_point_id ORDER BY interval_start_ts, arrival_seq) AS latest,
        count(DISTINCT service_point_id) AS candidates
    FROM standardize_intervals
    WHERE service_point_id IS NOT NULL AND interval_start_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    utility_id,
    meter_id,
    coalesce(m.service_point_id, latest) AS service_point_id,
    CASE
        WHEN m.service_point_id IS NOT NULL THEN 'feed'
        WHEN latest IS NOT NULL THEN 'inferred'
        ELSE 'none'
    END AS link_source,
    coalesce(candidates, 0) AS candidate_count,
    candidate_count > 1 AS is_ambiguous
FROM standardize_meters m
LEFT JOIN evidence USING (utility_id, meter_id)
WHERE meter_id IS NOT NULL
