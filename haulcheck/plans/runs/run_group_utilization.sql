-- Every sample of a run's groups between its start and its end, found pair by pair.
WITH r AS (
    SELECT runId, notebookData.jobStatus AS jobStatus, notebookData.startTime AS startTime,
           notebookData.endTime AS endTime,
           row_number() OVER (PARTITION BY runId ORDER BY
               CASE WHEN notebookData.jobStatus IN ('success', 'failed') THEN 1 ELSE 0 END DESC,
               received_at DESC, notebookData.endTime DESC NULLS LAST) AS rn
    FROM run_records
), runs AS (SELECT * FROM r WHERE rn = 1), p AS (
    SELECT driver_id, polled_at, split_part(workerHostPort, ':', 1) AS worker_host
    FROM driver_status WHERE workerHostPort IS NOT NULL
), s AS (
    SELECT PrivateIpAddress, observed_at, arg_min(group_name, InstanceId) AS group_name
    FROM hosts GROUP BY PrivateIpAddress, observed_at
), g AS (
    SELECT DISTINCT p.driver_id, s.group_name
    FROM p ASOF JOIN s ON s.PrivateIpAddress = p.worker_host AND s.observed_at <= p.polled_at
), m AS (
    SELECT DISTINCT * FROM metric_samples WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT runs.runId, m.group_name, m.metric, count(*) AS samples, avg(m.value) AS avg_value, max(m.value) AS max_value
FROM runs JOIN run_ledger l ON l.id = runs.runId
JOIN g ON g.driver_id = l.driver_id
JOIN m ON m.group_name = g.group_name AND epoch_us(m.ts) BETWEEN runs.startTime * 1000 AND runs.endTime * 1000
GROUP BY runs.runId, m.group_name, m.metric
