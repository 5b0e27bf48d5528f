-- Runs with a running record and no outcome.
SELECT runId, min(notebookData.startTime) AS startTime, max(received_at) AS last_received
FROM run_records GROUP BY runId
HAVING count(*) FILTER (WHERE notebookData.jobStatus = 'running') > 0
   AND count(*) FILTER (WHERE notebookData.jobStatus IN ('success', 'failed')) = 0
