-- Daily outcomes per source type.
WITH d AS (
    SELECT runId, notebookData.jobStatus AS jobStatus, notebookData.startTime AS startTime,
           notebookData.endTime AS endTime,
           row_number() OVER (PARTITION BY runId ORDER BY
               CASE WHEN notebookData.jobStatus IN ('success', 'failed') THEN 1 ELSE 0 END DESC,
               received_at DESC, notebookData.endTime DESC NULLS LAST) AS rn
    FROM run_records
), req AS (
    SELECT submission_id, notebook_params['inputSourceType'] AS source_type,
           row_number() OVER (PARTITION BY submission_id ORDER BY requested_at DESC) AS rn
    FROM job_requests
)
SELECT CAST(to_timestamp(d.startTime / 1000.0) AS DATE) AS day, q.source_type,
       count(*) AS runs,
       count(*) FILTER (WHERE jobStatus = 'success') AS succeeded,
       count(*) FILTER (WHERE jobStatus = 'failed') AS failed,
       sum(endTime - startTime) AS run_ms
FROM d LEFT JOIN req q ON q.submission_id = d.runId AND q.rn = 1
WHERE d.rn = 1
GROUP BY ALL
