SELECT * REPLACE (
    left(zip, 3) || '**' AS zip,
    CASE WHEN street IS NOT NULL THEN '***MASKED***' END AS street,
    CASE WHEN house_num IS NOT NULL THEN '***MASKED***' END AS house_num,
    CASE WHEN house_supp IS NOT NULL THEN '***MASKED***' END AS house_supp
)
FROM build_usage_fact_internal
