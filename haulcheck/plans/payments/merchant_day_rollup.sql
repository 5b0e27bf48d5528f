-- Payments and amounts by merchant and UTC day, merchant subtotals and grand total.
SELECT merchant_id, CAST(created_at AS DATE) AS day,
       CAST(CASE grouping(merchant_id, CAST(created_at AS DATE)) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM source_payments
GROUP BY GROUPING SETS ((merchant_id, CAST(created_at AS DATE)), (merchant_id), ())
