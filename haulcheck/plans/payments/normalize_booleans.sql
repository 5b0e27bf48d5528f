-- Rows whose flags are all valid, flags as booleans.
WITH f AS (
    SELECT payment_id,
           CASE WHEN lower(is_refund) IN ('y','yes','t','true','on','1') THEN true
                WHEN lower(is_refund) IN ('n','no','f','false','off','0') THEN false END AS r,
           CASE WHEN lower(is_flagged) IN ('y','yes','t','true','on','1') THEN true
                WHEN lower(is_flagged) IN ('n','no','f','false','off','0') THEN false END AS g,
           is_refund, is_flagged
    FROM source_payments
)
SELECT payment_id, r AS is_refund, g AS is_flagged FROM f
WHERE (is_refund IS NULL OR r IS NOT NULL) AND (is_flagged IS NULL OR g IS NOT NULL)
