-- Listed files once each, skipping empty and hidden files.
SELECT DISTINCT bucket, object_key, split_part(object_key, '/', -1) AS file_name,
       split_part(split_part(object_key, '/', -1), '.', 1) AS stem, size
FROM object_listing
WHERE size <> 0 AND NOT starts_with(split_part(object_key, '/', -1), '_')
  AND NOT starts_with(split_part(object_key, '/', -1), '.')
