-- Keys, rows and amounts per comparison outcome (all four outcomes).
WITH keys AS (
    SELECT payment_id FROM source_payments UNION SELECT payment_id FROM lake_payments
), sc AS (
    SELECT payment_id, count(*) AS n, sum(amount) AS a FROM source_payments GROUP BY payment_id
), tc AS (
    SELECT payment_id, count(*) AS n, sum(amount) AS a FROM lake_payments GROUP BY payment_id
), diff AS (
    SELECT DISTINCT payment_id FROM (
        SELECT * FROM (SELECT * FROM source_payments EXCEPT ALL SELECT * FROM lake_payments)
        UNION ALL
        SELECT * FROM (SELECT * FROM lake_payments EXCEPT ALL SELECT * FROM source_payments))
), labelled AS (
    SELECT CASE WHEN coalesce(tc.n, 0) = 0 THEN 'source_only'
                WHEN coalesce(sc.n, 0) = 0 THEN 'target_only'
                WHEN EXISTS (SELECT 1 FROM diff d WHERE d.payment_id IS NOT DISTINCT FROM k.payment_id)
                     THEN 'changed'
                ELSE 'equal' END AS outcome,
           coalesce(sc.n, 0) AS sn, coalesce(tc.n, 0) AS tn, sc.a AS sa, tc.a AS ta
    FROM keys k
    LEFT JOIN sc ON sc.payment_id IS NOT DISTINCT FROM k.payment_id
    LEFT JOIN tc ON tc.payment_id IS NOT DISTINCT FROM k.payment_id
), labels(outcome) AS (VALUES ('equal'), ('changed'), ('source_only'), ('target_only'))
SELECT l.outcome, count(x.outcome) AS keys, coalesce(sum(x.sn), 0) AS source_rows,
       coalesce(sum(x.tn), 0) AS target_rows,
       CAST(coalesce(sum(x.sa), 0) AS DECIMAL(38,2)) AS source_amount,
       CAST(coalesce(sum(x.ta), 0) AS DECIMAL(38,2)) AS target_amount
FROM labels l LEFT JOIN labelled x ON x.outcome = l.outcome
GROUP BY l.outcome
