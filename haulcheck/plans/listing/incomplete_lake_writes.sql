-- Lake folders with data files but no success marker.
WITH r AS (SELECT DISTINCT bucket, object_key, size FROM object_listing),
d AS (
    SELECT regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folder, size FROM r
    WHERE starts_with(object_key, 'lake/') AND ends_with(object_key, '.parquet')
)
SELECT folder, count(*) AS files, sum(size) AS bytes FROM d
WHERE folder NOT IN (SELECT regexp_extract(object_key, '^(.*)/[^/]*$', 1) FROM r
                     WHERE ends_with(object_key, '/_SUCCESS'))
GROUP BY folder
