-- Differing cells for keys present exactly once on each side, values as text.
WITH once AS (
    SELECT payment_id FROM source_payments WHERE payment_id IS NOT NULL
    GROUP BY payment_id HAVING count(*) = 1
    INTERSECT
    SELECT payment_id FROM lake_payments WHERE payment_id IS NOT NULL
    GROUP BY payment_id HAVING count(*) = 1
), txt AS (
    SELECT p.payment_id, side, column_name, value
    FROM (
        SELECT 0 AS side, * FROM source_payments UNION ALL SELECT 1 AS side, * FROM lake_payments
    ) p
    JOIN once o ON o.payment_id = p.payment_id,
    LATERAL (VALUES
        ('merchant_id', CAST(p.merchant_id AS VARCHAR)),
        ('account_ref', p.account_ref),
        ('payer_name', p.payer_name),
        ('payer_email', p.payer_email),
        ('amount', CAST(p.amount AS VARCHAR)),
        ('currency', p.currency),
        ('status', p.status),
        ('is_refund', p.is_refund),
        ('is_flagged', p.is_flagged),
        ('created_at', rtrim(rtrim(strftime(p.created_at, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')),
        ('updated_at', rtrim(rtrim(strftime(p.updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')),
        ('note', p.note),
        ('tags', CAST(to_json(p.tags) AS VARCHAR)),
        ('props', p.props)
    ) AS v(column_name, value)
)
SELECT s.payment_id, s.column_name, s.value AS source_value, t.value AS target_value
FROM txt s JOIN txt t ON s.payment_id = t.payment_id AND s.column_name = t.column_name
WHERE s.side = 0 AND t.side = 1 AND s.value IS DISTINCT FROM t.value
