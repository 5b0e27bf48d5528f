-- Ten merchants with the largest captured amount.
SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id) AS INTEGER) AS rank,
       merchant_id, amount
FROM (SELECT merchant_id, CAST(sum(amount) AS DECIMAL(38,2)) AS amount FROM source_payments
      WHERE status = 'captured' GROUP BY merchant_id)
ORDER BY amount DESC NULLS LAST, merchant_id
LIMIT 10
