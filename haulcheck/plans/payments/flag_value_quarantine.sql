-- Invalid flag values with row and column.
SELECT payment_id, 'is_refund' AS column_name, is_refund AS raw_value FROM source_payments
WHERE is_refund IS NOT NULL AND lower(is_refund) NOT IN ('y','yes','t','true','on','1','n','no','f','false','off','0')
UNION ALL
SELECT payment_id, 'is_flagged', is_flagged FROM source_payments
WHERE is_flagged IS NOT NULL AND lower(is_flagged) NOT IN ('y','yes','t','true','on','1','n','no','f','false','off','0')
