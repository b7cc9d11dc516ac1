SELECT utility_id, service_point_id, peak_usage_value, peak_usage_ts, total_usage
FROM observed_days
WHERE usage_date = DATE '2024-03-15'
