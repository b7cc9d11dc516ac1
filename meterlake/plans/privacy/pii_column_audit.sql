WITH addresses AS (
    SELECT 'service_points' AS table_name, street, house_num, house_supp, zip
    FROM standardize_service_points
    UNION ALL
    SELECT 'usage_internal', street, house_num, house_supp, zip FROM build_usage_fact_internal
    UNION ALL
    SELECT 'usage_external', street, house_num, house_supp, zip FROM build_usage_fact
    UNION ALL
    SELECT unnest(['service_points', 'usage_internal', 'usage_external']), NULL, NULL, NULL, NULL
), cells AS (
    SELECT
        table_name,
        unnest(['street', 'house_num', 'house_supp', 'zip']) AS column_name,
        unnest([street, house_num, house_supp, zip]) AS cell
    FROM addresses
)
SELECT
    table_name,
    column_name,
    CASE WHEN column_name = 'zip' THEN 'quasi' ELSE 'direct' END AS pii_class,
    count(cell) AS filled_count,
    count(*) FILTER (
        CASE WHEN column_name = 'zip' THEN NOT regexp_full_match(cell, '(?s).{0,3}\*\*')
        ELSE cell <> '***MASKED***' END
    ) AS exposed_count
FROM cells
GROUP BY table_name, column_name
