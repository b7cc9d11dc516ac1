WITH cells AS (
    SELECT
        utility_id,
        arrival_seq,
        unnest(['timestamp', 'duration', 'value']) AS column_name,
        unnest([start_text, duration_text, value_text]) AS raw_text,
        unnest([interval_start_ts IS NULL, duration_seconds IS NULL, value IS NULL]) AS unread
    FROM parsed_readings
)
SELECT
    utility_id, column_name, raw_text, count(*) AS row_count, min(arrival_seq) AS first_arrival_seq
FROM cells
WHERE unread AND raw_text IS NOT NULL
GROUP BY ALL
