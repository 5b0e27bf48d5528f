-- Outcome per payment_id of the source against the lake copy (null key is one value).
WITH keys AS (
    SELECT payment_id FROM source_payments UNION SELECT payment_id FROM lake_payments
), sc AS (
    SELECT payment_id, count(*) AS n FROM source_payments GROUP BY payment_id
), tc AS (
    SELECT payment_id, count(*) AS n FROM lake_payments GROUP BY payment_id
), diff AS (
    SELECT DISTINCT payment_id FROM (
        SELECT * FROM (SELECT * FROM source_payments EXCEPT ALL SELECT * FROM lake_payments)
        UNION ALL
        SELECT * FROM (SELECT * FROM lake_payments EXCEPT ALL SELECT * FROM source_payments))
)
SELECT k.payment_id,
       CASE WHEN coalesce(tc.n, 0) = 0 THEN 'source_only'
            WHEN coalesce(sc.n, 0) = 0 THEN 'target_only'
            WHEN EXISTS (SELECT 1 FROM diff d WHERE d.payment_id IS NOT DISTINCT FROM k.payment_id)
                 THEN 'changed'
            ELSE 'equal' END AS outcome,
       coalesce(sc.n, 0) AS source_rows,
       coalesce(tc.n, 0) AS target_rows
FROM keys k
LEFT JOIN sc ON sc.payment_id IS NOT DISTINCT FROM k.payment_id
LEFT JOIN tc ON tc.payment_id IS NOT DISTINCT FROM k.payment_id
