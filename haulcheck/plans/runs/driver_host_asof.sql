-- For each poll with a worker, the host snapshot of that address at or before it.
WITH p AS (
    SELECT driver_id, polled_at, split_part(workerHostPort, ':', 1) AS worker_host
    FROM driver_status WHERE workerHostPort IS NOT NULL
), s AS (
    SELECT PrivateIpAddress, observed_at, min(InstanceId) AS InstanceId
    FROM hosts GROUP BY PrivateIpAddress, observed_at
)
SELECT p.driver_id, p.polled_at, p.worker_host, s.InstanceId, s.observed_at
FROM p ASOF LEFT JOIN s ON s.PrivateIpAddress = p.worker_host AND s.observed_at <= p.polled_at
