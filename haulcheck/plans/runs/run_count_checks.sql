-- Count checks of successful runs by write mode.
WITH d AS (
    SELECT runId, notebookData.jobStatus AS jobStatus,
           notebookData.sourceRowCount AS sourceRowCount,
           notebookData.beforeTargetCount AS beforeTargetCount,
           notebookData.afterTargetCount AS afterTargetCount,
           row_number() OVER (PARTITION BY runId ORDER BY
               CASE WHEN notebookData.jobStatus IN ('success', 'failed') THEN 1 ELSE 0 END DESC,
               received_at DESC, notebookData.endTime DESC NULLS LAST) AS rn
    FROM run_records
), req AS (
    SELECT submission_id,
           CASE WHEN map_contains(notebook_params, 'targetWriteMode')
                THEN notebook_params['targetWriteMode'] ELSE 'overwrite' END AS write_mode,
           row_number() OVER (PARTITION BY submission_id ORDER BY requested_at DESC) AS rn
    FROM job_requests
), j AS (
    SELECT d.runId, q.write_mode, sourceRowCount, beforeTargetCount, afterTargetCount,
           CASE WHEN q.write_mode = 'append' THEN beforeTargetCount + sourceRowCount
                ELSE sourceRowCount END AS expected_after
    FROM d JOIN req q ON q.submission_id = d.runId AND q.rn = 1
    WHERE d.rn = 1 AND d.jobStatus = 'success' AND q.write_mode IN ('append', 'overwrite')
)
SELECT *, afterTargetCount = expected_after AS ok FROM j
