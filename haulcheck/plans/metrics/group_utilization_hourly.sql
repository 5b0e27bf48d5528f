-- Hourly utilisation per group and metric.
SELECT group_name, metric, date_trunc('hour', ts) AS hour, count(*) AS samples,
       avg(value) AS avg_value, max(value) AS max_value, count(DISTINCT InstanceId) AS instances
FROM (SELECT DISTINCT * FROM metric_samples)
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
