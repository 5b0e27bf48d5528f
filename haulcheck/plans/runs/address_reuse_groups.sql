-- Instances linked through shared private addresses (connected components).
WITH RECURSIVE pairs AS (
    SELECT DISTINCT a.InstanceId AS x, b.InstanceId AS y
    FROM hosts a JOIN hosts b ON a.PrivateIpAddress = b.PrivateIpAddress
), reach(x, y) AS (
    SELECT x, y FROM pairs
    UNION
    SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y
), grp AS (
    SELECT x AS InstanceId, min(y) AS group_id FROM reach GROUP BY x
)
SELECT InstanceId, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp
