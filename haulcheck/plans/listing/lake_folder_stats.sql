-- Data files, bytes and small files per lake folder.
WITH r AS (SELECT DISTINCT bucket, object_key, size FROM object_listing),
d AS (
    SELECT regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folder, size FROM r
    WHERE starts_with(object_key, 'lake/') AND ends_with(object_key, '.parquet')
), m AS (
    SELECT DISTINCT regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folder FROM r
    WHERE ends_with(object_key, '/_SUCCESS')
)
SELECT d.folder, count(*) AS files, sum(size) AS bytes,
       count(*) FILTER (WHERE size < 134217728) AS small_files,
       bool_or(m.folder IS NOT NULL) AS has_success
FROM d LEFT JOIN m ON m.folder = d.folder
GROUP BY d.folder
