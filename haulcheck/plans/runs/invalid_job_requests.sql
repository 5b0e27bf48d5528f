-- Invalid requests with every reason each one failed.
WITH r AS (SELECT DISTINCT submission_id, requested_at, notebook_params AS p FROM job_requests),
t AS (
    SELECT submission_id, requested_at, p,
           p['inputSourceType'] IN ('postgresql', 'redshift', 'snowflake', 'mssql', 'databricks') AS ok_source,
           NOT map_contains(p, 'targetWriteMode')
               OR p['targetWriteMode'] IN ('overwrite', 'append', 'ignore', 'error') AS ok_mode,
           NOT map_contains(p, 'inputNumPartitions')
               OR coalesce(regexp_full_match(p['inputNumPartitions'], '[0-9]+')
                           AND TRY_CAST(p['inputNumPartitions'] AS INTEGER) > 0, false) AS ok_parts,
           NOT map_contains(p, 'inputSpark')
               OR coalesce(lower(p['inputSpark']) IN ('y','yes','t','true','on','1','n','no','f','false','off','0'), false) AS ok_spark,
           NOT map_contains(p, 'performETL')
               OR coalesce(lower(p['performETL']) IN ('y','yes','t','true','on','1','n','no','f','false','off','0'), false) AS ok_etl
    FROM r
), reasons AS (
    SELECT submission_id, requested_at,
           list_filter([
               CASE WHEN NOT coalesce(ok_source, false) THEN 'unknown or missing inputSourceType' END,
               CASE WHEN NOT coalesce(ok_mode, false) THEN 'unknown targetWriteMode' END,
               CASE WHEN NOT ok_parts THEN 'inputNumPartitions is not a positive integer' END,
               CASE WHEN NOT ok_spark THEN 'inputSpark is not a text boolean' END,
               CASE WHEN NOT ok_etl THEN 'performETL is not a text boolean' END], lambda x: x IS NOT NULL) AS reasons
    FROM t
)
SELECT * FROM reasons WHERE len(reasons) > 0
