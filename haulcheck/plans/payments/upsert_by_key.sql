-- Lake copy with the deciding change per key applied; new keys inserted.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM payment_changes) WHERE rn = 1
)
SELECT l.payment_id, l.merchant_id, l.account_ref, l.payer_name,
       CASE WHEN d.payment_id IS NOT NULL THEN d.payer_email ELSE l.payer_email END AS payer_email,
       CASE WHEN d.payment_id IS NOT NULL THEN d.amount ELSE l.amount END AS amount,
       l.currency,
       CASE WHEN d.payment_id IS NOT NULL THEN d.status ELSE l.status END AS status,
       l.is_refund, l.is_flagged, l.created_at, l.updated_at, l.note, l.tags, l.props
FROM lake_payments l LEFT JOIN d ON d.payment_id = l.payment_id
UNION ALL
SELECT d.payment_id, NULL, NULL, NULL, d.payer_email, d.amount, NULL, d.status, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL
FROM d WHERE NOT EXISTS (SELECT 1 FROM lake_payments l WHERE l.payment_id = d.payment_id)
