WITH mentions AS (
    SELECT 'reading' AS side, 'meter' AS kind, utility_id, meter_id AS id FROM standardize_intervals
    UNION ALL
    SELECT 'reading', 'service_point', utility_id, service_point_id FROM standardize_intervals
    UNION ALL SELECT 'meter', 'service_point', utility_id, service_point_id FROM standardize_meters
    UNION ALL SELECT 'list', 'meter', utility_id, meter_id FROM standardize_meters
    UNION ALL
    SELECT 'list', 'service_point', utility_id, service_point_id FROM standardize_service_points
), spellings AS (
    SELECT
        *,
        translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS bare,
        if(
            regexp_full_match(bare, '[0-9]+(\.0)?'),
            coalesce(nullif(ltrim(split_part(bare, '.', 1), '0'), ''), '0'),
            nullif(bare, '')
        ) AS normal_id
    FROM (SELECT *, count(*) AS row_count FROM mentions GROUP BY ALL)
), lists AS (
    SELECT * FROM spellings WHERE side = 'list'
)
SELECT
    o.side || '_' || kind AS link, utility_id, o.id AS orphan_id, l.id AS listed_id, normal_id,
    count(*) OVER (PARTITION BY o.side, kind, utility_id, o.id) AS candidate_count, o.row_count
FROM (SELECT * FROM spellings ANTI JOIN lists USING (kind, utility_id, id)) o
JOIN lists l USING (kind, utility_id, normal_id)
