-- Row, null and exact sum totals per column.
WITH s AS (SELECT * FROM source_payments), t AS (SELECT * FROM lake_payments),
n AS (SELECT (SELECT count(*) FROM s) AS sr, (SELECT count(*) FROM t) AS tr)
SELECT c.column_name, n.sr AS source_rows, n.tr AS target_rows, c.sn AS source_nulls,
       c.tn AS target_nulls, c.ss AS source_sum, c.ts AS target_sum
FROM n, (
    SELECT 'payment_id' AS column_name, (SELECT count(*) FROM s WHERE payment_id IS NULL) AS sn,
           (SELECT count(*) FROM t WHERE payment_id IS NULL) AS tn,
           (SELECT CAST(sum(payment_id) AS DECIMAL(38,2)) FROM s) AS ss,
           (SELECT CAST(sum(payment_id) AS DECIMAL(38,2)) FROM t) AS ts
    UNION ALL SELECT 'merchant_id', (SELECT count(*) FROM s WHERE merchant_id IS NULL),
           (SELECT count(*) FROM t WHERE merchant_id IS NULL),
           (SELECT CAST(sum(merchant_id) AS DECIMAL(38,2)) FROM s),
           (SELECT CAST(sum(merchant_id) AS DECIMAL(38,2)) FROM t)
    UNION ALL SELECT 'amount', (SELECT count(*) FROM s WHERE amount IS NULL),
           (SELECT count(*) FROM t WHERE amount IS NULL),
           (SELECT CAST(sum(amount) AS DECIMAL(38,2)) FROM s),
           (SELECT CAST(sum(amount) AS DECIMAL(38,2)) FROM t)
    UNION ALL SELECT 'account_ref', (SELECT count(*) FROM s WHERE account_ref IS NULL), (SELECT count(*) FROM t WHERE account_ref IS NULL), NULL, NULL
    UNION ALL SELECT 'payer_name', (SELECT count(*) FROM s WHERE payer_name IS NULL), (SELECT count(*) FROM t WHERE payer_name IS NULL), NULL, NULL
    UNION ALL SELECT 'payer_email', (SELECT count(*) FROM s WHERE payer_email IS NULL), (SELECT count(*) FROM t WHERE payer_email IS NULL), NULL, NULL
    UNION ALL SELECT 'currency', (SELECT count(*) FROM s WHERE currency IS NULL), (SELECT count(*) FROM t WHERE currency IS NULL), NULL, NULL
    UNION ALL SELECT 'status', (SELECT count(*) FROM s WHERE status IS NULL), (SELECT count(*) FROM t WHERE status IS NULL), NULL, NULL
    UNION ALL SELECT 'is_refund', (SELECT count(*) FROM s WHERE is_refund IS NULL), (SELECT count(*) FROM t WHERE is_refund IS NULL), NULL, NULL
    UNION ALL SELECT 'is_flagged', (SELECT count(*) FROM s WHERE is_flagged IS NULL), (SELECT count(*) FROM t WHERE is_flagged IS NULL), NULL, NULL
    UNION ALL SELECT 'created_at', (SELECT count(*) FROM s WHERE created_at IS NULL), (SELECT count(*) FROM t WHERE created_at IS NULL), NULL, NULL
    UNION ALL SELECT 'updated_at', (SELECT count(*) FROM s WHERE updated_at IS NULL), (SELECT count(*) FROM t WHERE updated_at IS NULL), NULL, NULL
    UNION ALL SELECT 'note', (SELECT count(*) FROM s WHERE note IS NULL), (SELECT count(*) FROM t WHERE note IS NULL), NULL, NULL
    UNION ALL SELECT 'tags', (SELECT count(*) FROM s WHERE tags IS NULL), (SELECT count(*) FROM t WHERE tags IS NULL), NULL, NULL
    UNION ALL SELECT 'props', (SELECT count(*) FROM s WHERE props IS NULL), (SELECT count(*) FROM t WHERE props IS NULL), NULL, NULL
) c
