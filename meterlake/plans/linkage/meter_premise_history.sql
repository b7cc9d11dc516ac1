WITH states AS (
    SELECT meter_id, drop_date, [arg_min_null(service_point_id, arrival_seq)] AS state
    FROM meter_listings
    WHERE utility_id = 'UTILITY2' AND meter_id IS NOT NULL
    GROUP BY meter_id, drop_date
), changes AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY meter_id ORDER BY drop_date)
)
SELECT
    meter_id,
    (row_number() OVER by_drop)::INT AS version_no,
    state[1] AS service_point_id,
    drop_date AS valid_from,
    lead(drop_date) OVER by_drop AS valid_to
FROM changes
WINDOW by_drop AS (PARTITION BY meter_id ORDER BY drop_date)
