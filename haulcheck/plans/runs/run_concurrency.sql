-- Running total of starts less ends, over the moments at which it changes.
WITH r AS (
    SELECT runId, notebookData.jobStatus AS jobStatus, notebookData.startTime AS startTime,
           notebookData.endTime AS endTime,
           row_number() OVER (PARTITION BY runId ORDER BY
               CASE WHEN notebookData.jobStatus IN ('success', 'failed') THEN 1 ELSE 0 END DESC,
               received_at DESC, notebookData.endTime DESC NULLS LAST) AS rn
    FROM run_records
), runs AS (SELECT * FROM r WHERE rn = 1), e AS (
    SELECT startTime AS t, 1 AS d FROM runs WHERE endTime > startTime
    UNION ALL SELECT endTime, -1 FROM runs WHERE endTime > startTime
), c AS (SELECT t, sum(d) AS d FROM e GROUP BY t HAVING sum(d) <> 0),
s AS (SELECT t AS from_time, lead(t) OVER (ORDER BY t) AS to_time,
             CAST(sum(d) OVER (ORDER BY t) AS BIGINT) AS active_runs FROM c)
SELECT * FROM s WHERE active_runs > 0
