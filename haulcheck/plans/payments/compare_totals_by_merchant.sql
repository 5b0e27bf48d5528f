-- Row counts and amount totals per merchant on both sides.
WITH m AS (SELECT merchant_id FROM source_payments UNION SELECT merchant_id FROM lake_payments),
s AS (SELECT merchant_id, count(*) AS n, sum(amount) AS a FROM source_payments GROUP BY merchant_id),
t AS (SELECT merchant_id, count(*) AS n, sum(amount) AS a FROM lake_payments GROUP BY merchant_id)
SELECT m.merchant_id, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       CAST(coalesce(s.a, 0) AS DECIMAL(38,2)) AS source_amount,
       CAST(coalesce(t.a, 0) AS DECIMAL(38,2)) AS target_amount,
       coalesce(s.n, 0) = coalesce(t.n, 0) AND coalesce(s.a, 0) = coalesce(t.a, 0) AS matches
FROM m
LEFT JOIN s ON s.merchant_id IS NOT DISTINCT FROM m.merchant_id
LEFT JOIN t ON t.merchant_id IS NOT DISTINCT FROM m.merchant_id
