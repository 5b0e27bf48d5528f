-- Parsed props, one row per payment and distinct tag.
WITH p AS (
    SELECT payment_id, tags,
           CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN props END AS j
    FROM source_payments
)
SELECT payment_id, tag,
       json_extract_string(j, '$.channel') AS channel,
       TRY_CAST(json_extract(j, '$.risk') AS DOUBLE) AS risk,
       TRY_CAST(json_extract(j, '$.attempt') AS INTEGER) AS attempt
FROM p, LATERAL (
    SELECT unnest(CASE WHEN tags IS NULL OR len(tags) = 0 THEN [NULL::VARCHAR]
                       ELSE list_distinct(tags) END) AS tag)
