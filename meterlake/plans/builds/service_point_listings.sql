-- Every raw service point row in model columns, with missing cells as nulls.
SELECT
    arrival_seq,
    drop_date,
    CASE WHEN COLUMNS(* EXCLUDE (arrival_seq, drop_date)) NOT IN (SELECT token FROM missing_tokens)
        THEN COLUMNS(* EXCLUDE (arrival_seq, drop_date)) END
FROM (
    SELECT
        arrival_seq, drop_date, 'UTILITY1' AS utility_id, service_point_id, service_point_number,
        NULL AS house_num, service_point_street AS street, NULL AS house_supp,
        service_point_city AS city, service_point_zip AS zip, service_point_state AS state,
        installed_at, removed_at, created AS created_at, updated AS updated_at
    FROM utility1_service_points
    UNION ALL
    SELECT
        arrival_seq, drop_date, 'UTILITY2', premise_id, NULL,
        premise_house_num, premise_street, premise_house_supp,
        premise_city, premise_zip, premise_region,
        NULL, NULL, created_date, NULL
    FROM utility2_service_points
)
