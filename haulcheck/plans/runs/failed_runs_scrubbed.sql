-- Failed runs with password values masked, cut to 500 characters.
WITH r AS (
    SELECT runId, notebookData.jobStatus AS jobStatus, notebookData.startTime AS startTime,
           notebookData.endTime AS endTime, notebookData.statusMessage AS msg,
           row_number() OVER (PARTITION BY runId ORDER BY
               CASE WHEN notebookData.jobStatus IN ('success', 'failed') THEN 1 ELSE 0 END DESC,
               received_at DESC, notebookData.endTime DESC NULLS LAST) AS rn
    FROM run_records
)
SELECT runId, startTime, endTime,
       substring(regexp_replace(msg, '(password=)[^;\s]*', '\1***', 'gi'), 1, 500) AS message
FROM r WHERE rn = 1 AND jobStatus = 'failed'
