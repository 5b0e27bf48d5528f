-- Typed ingest specs with a validity flag.
WITH r AS (SELECT DISTINCT submission_id, requested_at, notebook_params AS p FROM job_requests),
t AS (
    SELECT submission_id, requested_at,
           CASE WHEN p['inputSourceType'] IN ('postgresql', 'redshift', 'snowflake', 'mssql', 'databricks')
                THEN p['inputSourceType'] END AS source_type,
           CASE WHEN NOT map_contains(p, 'targetWriteMode') THEN 'overwrite'
                WHEN p['targetWriteMode'] IN ('overwrite', 'append', 'ignore', 'error')
                THEN p['targetWriteMode'] END AS write_mode,
           CASE WHEN regexp_full_match(p['inputNumPartitions'], '[0-9]+')
                     AND TRY_CAST(p['inputNumPartitions'] AS INTEGER) > 0
                THEN TRY_CAST(p['inputNumPartitions'] AS INTEGER) END AS num_partitions,
           CASE WHEN lower(p['inputSpark']) IN ('y','yes','t','true','on','1') THEN true
                WHEN lower(p['inputSpark']) IN ('n','no','f','false','off','0') THEN false END AS input_spark,
           CASE WHEN lower(p['performETL']) IN ('y','yes','t','true','on','1') THEN true
                WHEN lower(p['performETL']) IN ('n','no','f','false','off','0') THEN false END AS perform_etl,
           map_contains(p, 'inputNumPartitions') AS hp, map_contains(p, 'inputSpark') AS hs,
           map_contains(p, 'performETL') AS he
    FROM r
)
SELECT submission_id, requested_at, source_type, write_mode, num_partitions, input_spark,
       perform_etl,
       source_type IS NOT NULL AND write_mode IS NOT NULL
       AND (num_partitions IS NOT NULL OR NOT hp)
       AND (input_spark IS NOT NULL OR NOT hs)
       AND (perform_etl IS NOT NULL OR NOT he) AS valid
FROM t
