WITH records AS (
    SELECT upper(feed) AS utility_id, entity, line_seq AS arrival_seq, cells FROM landed_records
), places AS (
    SELECT
        utility_id,
        coalesce(cells['service_point_id'], cells['premise_id']) AS service_point_id,
        arg_min_null(coalesce(cells['service_point_city'], cells['premise_city']), arrival_seq)
            AS city,
        arg_min_null(coalesce(cells['service_point_zip'], cells['premise_zip']), arrival_seq) AS zip
    FROM records
    WHERE entity = 'service_points'
    GROUP BY ALL
), premises AS (
    SELECT
        utility_id,
        cells['meter_id'] AS meter_id,
        arg_min_null(cells['premise_id'], arrival_seq) AS premise_id
    FROM records
    WHERE entity = 'meters'
    GROUP BY ALL
), parsed AS (
    SELECT
        r.utility_id,
        coalesce(cells['service_delivery_point_id'], premise_id) AS service_point_id,
        cells['meter_id'] AS meter_id,
        cells['channel'] AS channel,
        CASE
            WHEN r.utility_id = 'UTILITY2' AND regexp_full_match(cells['timestamp'], '\d{8}')
                THEN try_strptime(cells['timestamp'], '%Y%m%d')
            WHEN r.utility_id = 'UTILITY1' AND regexp_full_match(
                cells['timestamp'],
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
            ) THEN make_timestamp(epoch_us(TRY_CAST(
                regexp_replace(cells['timestamp'], '^(.{19}(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ
            )))
        END AS interval_start_ts,
        CASE WHEN regexp_full_match(cells['value'], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(trim(cells['value']) AS DOUBLE))
            THEN TRY_CAST(trim(cells['value']) AS DOUBLE) END AS value,
        arrival_seq
    FROM records r
    LEFT JOIN premises p ON p.utility_id = r.utility_id AND p.meter_id = cells['meter_id']
    WHERE entity = 'intervals'
), readings AS (
    SELECT *
    FROM parsed
    QUALIFY arrival_seq = min(arrival_seq) OVER (
        PARTITION BY utility_id, service_point_id, meter_id, interval_start_ts, channel
    )
)
SELECT
    utility_id,
    coalesce(service_point_id, 'UNKNOWN_SERVICE_POINT') AS service_point_id,
    interval_start_ts::DATE::TIMESTAMP AS bucket_start,
    interval_start_ts::DATE + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS bucket_end,
    round(coalesce(sum(value), 0), 6) AS total_usage,
    count(value) AS interval_count,
    max(value) AS peak_usage_value,
    first(interval_start_ts ORDER BY value DESC, arrival_seq) FILTER (value IS NOT NULL)
        AS peak_usage_ts,
    min(value) AS pit_usage_value,
    first(interval_start_ts ORDER BY value, arrival_seq) FILTER (value IS NOT NULL) AS pit_usage_ts,
    city,
    left(zip, 3) || '**' AS zip
FROM readings
LEFT JOIN places USING (utility_id, service_point_id)
WHERE interval_start_ts IS NOT NULL
GROUP BY ALL
