-- Payments per merchant.
SELECT merchant_id, count(*) AS payments FROM source_payments GROUP BY merchant_id
