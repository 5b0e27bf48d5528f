-- Runs of each requested lake table: latest success, and failures after it.
WITH r AS (
    SELECT runId, notebookData.jobStatus AS jobStatus, notebookData.startTime AS startTime,
           notebookData.endTime AS endTime,
           row_number() OVER (PARTITION BY runId ORDER BY
               CASE WHEN notebookData.jobStatus IN ('success', 'failed') THEN 1 ELSE 0 END DESC,
               received_at DESC, notebookData.endTime DESC NULLS LAST) AS rn
    FROM run_records
), runs AS (SELECT * FROM r WHERE rn = 1), q AS (
    SELECT DISTINCT notebook_params['targetDatabase'] AS database, notebook_params['targetDbTable'] AS table_name,
           submission_id
    FROM job_requests WHERE notebook_params['targetSourceType'] = 's3'
), x AS (
    SELECT q.*, runs.jobStatus, runs.endTime,
           max(CASE WHEN jobStatus = 'success' THEN endTime END) OVER (PARTITION BY database, table_name) AS last_success
    FROM q LEFT JOIN runs ON runs.runId = q.submission_id
    WHERE database IS NOT NULL AND table_name IS NOT NULL
)
SELECT database, table_name, count(jobStatus) AS runs, any_value(last_success) AS last_success,
       count(*) FILTER (jobStatus = 'failed' AND (last_success IS NULL OR endTime > last_success)) AS failed_since
FROM x GROUP BY database, table_name
