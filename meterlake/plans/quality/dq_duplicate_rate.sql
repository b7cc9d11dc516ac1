SELECT
    count(*) AS raw_rows,
    count(DISTINCT [meter_id, start_text, channel]) AS distinct_keys,
    raw_rows - distinct_keys AS duplicate_rows,
    100 * duplicate_rows / nullif(raw_rows, 0) AS duplicate_pct
FROM reading_listings
WHERE utility_id = 'UTILITY2'
