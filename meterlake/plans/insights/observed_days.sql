-- The days on which a real location has at least one value.
SELECT *, bucket_start::DATE AS usage_date
FROM build_daily_summary
WHERE interval_count > 0 AND service_point_id <> 'UNKNOWN_SERVICE_POINT'
