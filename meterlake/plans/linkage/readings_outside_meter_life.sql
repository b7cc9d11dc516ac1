WITH lives AS (
    SELECT
        utility_id,
        meter_id,
        try_strptime(regexp_extract(installed_at, '^\d{8}$'), '%Y%m%d')::DATE AS installed_on,
        try_strptime(regexp_extract(removed_at, '^\d{8}$'), '%Y%m%d')::DATE AS removed_on
    FROM standardize_meters
    WHERE utility_id = 'UTILITY2'
)
SELECT
    meter_id, interval_start_ts, channel, value, installed_on, removed_on,
    CASE
        WHEN interval_start_ts::DATE < installed_on THEN 'before_install'
        WHEN interval_start_ts::DATE > removed_on THEN 'after_removal'
    END AS reason
FROM standardize_intervals
JOIN lives USING (utility_id, meter_id)
WHERE reason IS NOT NULL
