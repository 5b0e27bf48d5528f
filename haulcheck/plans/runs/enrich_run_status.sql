-- Shaped driver polls with the worker's public address.
WITH latest AS (
    SELECT PrivateIpAddress, max(observed_at) AS t FROM hosts GROUP BY PrivateIpAddress
), pub AS (
    SELECT h.PrivateIpAddress,
           min(CASE WHEN h.state = 'running' THEN h.PublicIpAddress END) AS public_ip
    FROM hosts h JOIN latest l ON l.PrivateIpAddress = h.PrivateIpAddress AND l.t = h.observed_at
    GROUP BY h.PrivateIpAddress
)
SELECT d.driver_id,
       CASE WHEN d.driverState = 'FINISHED' THEN 'COMPLETED' ELSE d.driverState END AS state,
       split_part(d.workerHostPort, ':', 1) AS worker_host,
       p.public_ip, d.polled_at
FROM driver_status d LEFT JOIN pub p ON p.PrivateIpAddress = split_part(d.workerHostPort, ':', 1)
