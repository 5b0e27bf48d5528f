-- Average usable utilisation per group, metric and 300-second period.
SELECT group_name, metric, to_timestamp(floor(epoch(ts) / 300) * 300) AS period_start,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS samples,
       avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS avg_value
FROM (SELECT DISTINCT * FROM metric_samples)
GROUP BY ALL
