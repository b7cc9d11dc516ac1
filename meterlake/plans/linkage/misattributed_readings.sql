SELECT
    i.meter_id,
    i.service_point_id AS booked_service_point_id,
    h.service_point_id AS listed_service_point_id,
    count(*) AS reading_count,
    round(coalesce(sum(value), 0), 6) AS total_usage,
    min(interval_start_ts)::DATE AS first_date,
    max(interval_start_ts)::DATE AS last_date
FROM standardize_intervals i
JOIN meter_premise_history h
    ON h.meter_id = i.meter_id
    AND interval_start_ts >= valid_from
    AND (valid_to IS NULL OR interval_start_ts < valid_to)
WHERE utility_id = 'UTILITY2' AND i.service_point_id IS DISTINCT FROM h.service_point_id
GROUP BY ALL
