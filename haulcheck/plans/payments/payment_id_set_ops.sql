-- Sizes of set operations over the key columns.
SELECT 'union' AS operation, (SELECT count(*) FROM (SELECT payment_id FROM source_payments UNION SELECT payment_id FROM lake_payments)) AS rows
UNION ALL SELECT 'union_all', (SELECT count(*) FROM (SELECT payment_id FROM source_payments UNION ALL SELECT payment_id FROM lake_payments))
UNION ALL SELECT 'intersect', (SELECT count(*) FROM (SELECT payment_id FROM source_payments INTERSECT SELECT payment_id FROM lake_payments))
UNION ALL SELECT 'intersect_all', (SELECT count(*) FROM (SELECT payment_id FROM source_payments INTERSECT ALL SELECT payment_id FROM lake_payments))
UNION ALL SELECT 'except', (SELECT count(*) FROM (SELECT payment_id FROM source_payments EXCEPT SELECT payment_id FROM lake_payments))
UNION ALL SELECT 'except_all', (SELECT count(*) FROM (SELECT payment_id FROM source_payments EXCEPT ALL SELECT payment_id FROM lake_payments))
UNION ALL SELECT 'reverse_except_all', (SELECT count(*) FROM (SELECT payment_id FROM lake_payments EXCEPT ALL SELECT payment_id FROM source_payments))
