-- One row per ledger entry with source type and final status.
WITH req AS (
    SELECT submission_id, notebook_params['inputSourceType'] AS source_type,
           row_number() OVER (PARTITION BY submission_id ORDER BY requested_at DESC) AS rn
    FROM job_requests
), fin AS (
    SELECT runId, notebookData.jobStatus AS final_status, notebookData.endTime AS end_time,
           row_number() OVER (PARTITION BY runId ORDER BY received_at DESC,
                              notebookData.endTime DESC NULLS LAST) AS rn
    FROM run_records WHERE notebookData.jobStatus IN ('success', 'failed')
)
SELECT l.id, l.application_id, l.driver_id, q.source_type, f.final_status, f.end_time
FROM run_ledger l
LEFT JOIN req q ON q.submission_id = l.id AND q.rn = 1
LEFT JOIN fin f ON f.runId = l.id AND f.rn = 1
