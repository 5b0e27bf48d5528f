-- Rows whose flags are valid or null, flags as booleans, other columns unchanged.
WITH f AS (
    SELECT *,
           CASE WHEN lower(is_refund) IN ('y','yes','t','true','on','1') THEN true
                WHEN lower(is_refund) IN ('n','no','f','false','off','0') THEN false END AS r,
           CASE WHEN lower(is_flagged) IN ('y','yes','t','true','on','1') THEN true
                WHEN lower(is_flagged) IN ('n','no','f','false','off','0') THEN false END AS g
    FROM source_payments
)
SELECT payment_id, merchant_id, account_ref, payer_name, payer_email, amount, currency, status,
       r AS is_refund, g AS is_flagged, created_at, updated_at, note, tags, props
FROM f
WHERE (is_refund IS NULL OR r IS NOT NULL) AND (is_flagged IS NULL OR g IS NOT NULL)
