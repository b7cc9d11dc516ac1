-- Every raw reading with its time and numbers read; what cannot be read is null.
WITH cells AS (
    SELECT
        *,
        regexp_extract(
            start_text,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS iso,
        list_transform(
            [duration_text, value_text],
            lambda cell: CASE
                WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(trim(cell) AS DOUBLE))
                THEN TRY_CAST(trim(cell) AS DOUBLE)
            END
        ) AS numbers
    FROM reading_listings
), starts AS (
    SELECT
        *,
        CASE
            WHEN utility_id = 'UTILITY1' THEN TRY_CAST(iso.clock AS TIMESTAMP)
                - to_hours(coalesce(TRY_CAST(iso.sign || iso.hours AS BIGINT), 0))
                - to_minutes(coalesce(TRY_CAST(iso.sign || iso.minutes AS BIGINT), 0))
            WHEN regexp_full_match(start_text, '\d{8}') THEN TRY_CAST(
                concat_ws('-', start_text[1:4], start_text[5:6], start_text[7:8]) AS TIMESTAMP
            )
        END AS any_start
    FROM cells
)
SELECT
    * EXCLUDE (iso, numbers, any_start),
    CASE WHEN year(any_start) BETWEEN 1 AND 9999 THEN any_start END AS interval_start_ts,
    numbers[1] AS duration_seconds,
    numbers[2] AS value,
    CASE
        WHEN epoch(interval_start_ts) + coalesce(numbers[1], 0) >= epoch(TIMESTAMP '0001-01-01')
            AND epoch(interval_start_ts) + coalesce(numbers[1], 0) < epoch(TIMESTAMP '10000-01-01')
        THEN interval_start_ts + to_microseconds(round(coalesce(numbers[1], 0) * 1e6)::BIGINT)
    END AS interval_end_ts
FROM starts
