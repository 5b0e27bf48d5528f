-- Alarms with running instances of the group at the latest snapshot at or before them.
WITH p AS (
    SELECT group_name, metric, to_timestamp(floor(epoch(ts) / 300) * 300) AS period_start,
           avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS avg_value,
           CASE metric WHEN 'MemoryUtilization' THEN 70.0 WHEN 'CPUUtilization' THEN 80.0 END AS thr
    FROM (SELECT DISTINCT * FROM metric_samples)
    WHERE metric IN ('MemoryUtilization', 'CPUUtilization')
    GROUP BY ALL
), a AS (
    SELECT cur.group_name, cur.metric, cur.period_start,
           CAST(CASE WHEN cur.avg_value - cur.thr >= 20 THEN 3
                     WHEN cur.avg_value - cur.thr >= 10 THEN 2 ELSE 1 END AS INTEGER) AS step
    FROM p cur JOIN p prev
      ON prev.group_name = cur.group_name AND prev.metric = cur.metric
     AND prev.period_start = cur.period_start - INTERVAL 300 SECOND
    WHERE cur.avg_value >= cur.thr AND prev.avg_value >= prev.thr
), snaps AS (
    SELECT group_name, observed_at,
           count(DISTINCT InstanceId) FILTER (WHERE state = 'running') AS running
    FROM hosts GROUP BY ALL
)
SELECT a.group_name, a.metric, a.period_start, a.step, s.running
FROM a ASOF LEFT JOIN snaps s ON s.group_name = a.group_name AND s.observed_at <= a.period_start
