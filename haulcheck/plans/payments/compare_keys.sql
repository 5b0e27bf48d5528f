-- Keys whose count is not exactly one on both sides.
WITH keys AS (
    SELECT payment_id FROM source_payments UNION SELECT payment_id FROM lake_payments
), sc AS (
    SELECT payment_id, count(*) AS n FROM source_payments GROUP BY payment_id
), tc AS (
    SELECT payment_id, count(*) AS n FROM lake_payments GROUP BY payment_id
)
SELECT k.payment_id, coalesce(sc.n, 0) AS source_count, coalesce(tc.n, 0) AS target_count
FROM keys k
LEFT JOIN sc ON sc.payment_id IS NOT DISTINCT FROM k.payment_id
LEFT JOIN tc ON tc.payment_id IS NOT DISTINCT FROM k.payment_id
WHERE coalesce(sc.n, 0) <> 1 OR coalesce(tc.n, 0) <> 1
