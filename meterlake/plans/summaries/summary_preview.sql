SELECT
    (row_number() OVER (ORDER BY utility_id, service_point_id, bucket_start))::INT AS row_position,
    *,
    count(*) OVER () AS total_rows
FROM build_daily_summary
QUALIFY row_position <= 5
