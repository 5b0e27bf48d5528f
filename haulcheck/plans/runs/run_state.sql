-- Deciding record per run: final record if any, latest received_at, then largest endTime.
WITH r AS (
    SELECT runId, notebookData.jobStatus AS jobStatus, notebookData.startTime AS startTime,
           notebookData.endTime AS endTime, notebookData.sourceRowCount AS sourceRowCount,
           notebookData.afterTargetCount AS afterTargetCount, received_at,
           count(*) OVER (PARTITION BY runId) AS records,
           row_number() OVER (PARTITION BY runId ORDER BY
               CASE WHEN notebookData.jobStatus IN ('success', 'failed') THEN 1 ELSE 0 END DESC,
               received_at DESC, notebookData.endTime DESC NULLS LAST) AS rn
    FROM run_records
)
SELECT runId, jobStatus, startTime, endTime, sourceRowCount, afterTargetCount, records
FROM r WHERE rn = 1
