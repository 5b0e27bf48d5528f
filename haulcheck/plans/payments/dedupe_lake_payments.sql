-- One row per key of the lake copy: latest updated_at (nulls last), then first by content.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY payment_id
        ORDER BY updated_at DESC NULLS LAST, payment_id, merchant_id NULLS FIRST,
                 account_ref NULLS FIRST, payer_name NULLS FIRST, payer_email NULLS FIRST,
                 amount NULLS FIRST, currency NULLS FIRST, status NULLS FIRST,
                 is_refund NULLS FIRST, is_flagged NULLS FIRST, created_at NULLS FIRST,
                 updated_at NULLS FIRST, note NULLS FIRST, tags NULLS FIRST, props NULLS FIRST) AS rn
    FROM lake_payments WHERE payment_id IS NOT NULL)
WHERE rn = 1
