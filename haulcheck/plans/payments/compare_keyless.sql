-- Full rows whose count differs between source and lake copy.
WITH s AS (
    SELECT payment_id, merchant_id, account_ref, payer_name, payer_email, amount, currency, status,
           is_refund, is_flagged, created_at, updated_at, note, tags, props, count(*) AS n
    FROM source_payments GROUP BY ALL
), t AS (
    SELECT payment_id, merchant_id, account_ref, payer_name, payer_email, amount, currency, status,
           is_refund, is_flagged, created_at, updated_at, note, tags, props, count(*) AS n
    FROM lake_payments GROUP BY ALL
), rows AS (
    SELECT * EXCLUDE (n) FROM s UNION SELECT * EXCLUDE (n) FROM t
)
SELECT r.*, coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count
FROM rows r
LEFT JOIN s ON (s.payment_id, s.merchant_id, s.account_ref, s.payer_name, s.payer_email, s.amount,
                s.currency, s.status, s.is_refund, s.is_flagged, s.created_at, s.updated_at, s.note,
                s.tags, s.props) IS NOT DISTINCT FROM
               (r.payment_id, r.merchant_id, r.account_ref, r.payer_name, r.payer_email, r.amount,
                r.currency, r.status, r.is_refund, r.is_flagged, r.created_at, r.updated_at, r.note,
                r.tags, r.props)
LEFT JOIN t ON (t.payment_id, t.merchant_id, t.account_ref, t.payer_name, t.payer_email, t.amount,
                t.currency, t.status, t.is_refund, t.is_flagged, t.created_at, t.updated_at, t.note,
                t.tags, t.props) IS NOT DISTINCT FROM
               (r.payment_id, r.merchant_id, r.account_ref, r.payer_name, r.payer_email, r.amount,
                r.currency, r.status, r.is_refund, r.is_flagged, r.created_at, r.updated_at, r.note,
                r.tags, r.props)
WHERE coalesce(s.n, 0) <> coalesce(t.n, 0)
