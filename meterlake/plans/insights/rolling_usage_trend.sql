SELECT
    d.utility_id,
    d.service_point_id,
    d.usage_date,
    d.total_usage,
    count(*) FILTER (d.usage_date - e.usage_date < 7) AS week_days,
    avg(e.total_usage) FILTER (d.usage_date - e.usage_date < 7) AS week_mean,
    avg(e.total_usage) FILTER (d.usage_date - e.usage_date >= 7) AS prior_week_mean,
    CASE WHEN prior_week_mean > 0.000001 THEN week_mean / prior_week_mean END AS week_ratio
FROM observed_days d
JOIN observed_days e USING (utility_id, service_point_id)
WHERE d.usage_date - e.usage_date BETWEEN 0 AND 13
GROUP BY 1, 2, 3, 4
