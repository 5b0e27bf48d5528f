-- Row counts and amount totals per UTC creation day on both sides.
WITH d AS (SELECT CAST(created_at AS DATE) AS day FROM source_payments
           UNION SELECT CAST(created_at AS DATE) FROM lake_payments),
s AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n, sum(amount) AS a FROM source_payments GROUP BY 1),
t AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n, sum(amount) AS a FROM lake_payments GROUP BY 1)
SELECT d.day, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       CAST(coalesce(s.a, 0) AS DECIMAL(38,2)) AS source_amount,
       CAST(coalesce(t.a, 0) AS DECIMAL(38,2)) AS target_amount,
       coalesce(s.n, 0) = coalesce(t.n, 0) AND coalesce(s.a, 0) = coalesce(t.a, 0) AS matches
FROM d
LEFT JOIN s ON s.day IS NOT DISTINCT FROM d.day
LEFT JOIN t ON t.day IS NOT DISTINCT FROM d.day
