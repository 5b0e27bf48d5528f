-- Exact run counts per source type (quantiles are checked by rank in tests).
WITH d AS (
    SELECT runId, notebookData.startTime AS s, notebookData.endTime AS e,
           row_number() OVER (PARTITION BY runId ORDER BY
               CASE WHEN notebookData.jobStatus IN ('success', 'failed') THEN 1 ELSE 0 END DESC,
               received_at DESC, notebookData.endTime DESC NULLS LAST) AS rn
    FROM run_records
), req AS (
    SELECT submission_id, notebook_params['inputSourceType'] AS source_type,
           row_number() OVER (PARTITION BY submission_id ORDER BY requested_at DESC) AS rn
    FROM job_requests
)
SELECT q.source_type, count(*) AS runs,
       CAST(quantile_disc(e - s, 0.5) AS BIGINT) AS p50_ms,
       CAST(quantile_disc(e - s, 0.95) AS BIGINT) AS p95_ms
FROM d LEFT JOIN req q ON q.submission_id = d.runId AND q.rn = 1
WHERE d.rn = 1 AND s IS NOT NULL AND e IS NOT NULL
GROUP BY q.source_type
