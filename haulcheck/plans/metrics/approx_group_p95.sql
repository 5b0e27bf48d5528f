-- Exact sample counts and 95th percentile per group, metric and UTC day.
SELECT group_name, metric, CAST(ts AS DATE) AS day, count(*) AS samples,
       quantile_disc(value, 0.95) AS p95
FROM metric_samples WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
