-- Columns that differ, with the older copy's values in them.
SELECT * FROM (VALUES
    ('amount', 'retyped', 'decimal(18,2)', 'decimal(12,2)', (SELECT count(amount) FROM lake_payments_v1)),
    ('currency', 'added', 'string', NULL, 0),
    ('is_flagged', 'added', 'string', NULL, 0),
    ('created_at', 'retyped', 'timestamp', 'date', (SELECT count(created_at) FROM lake_payments_v1)),
    ('note', 'added', 'string', NULL, 0),
    ('tags', 'added', 'array<string>', NULL, 0),
    ('props', 'added', 'string', NULL, 0),
    ('terminal_code', 'dropped', NULL, 'string', (SELECT count(terminal_code) FROM lake_payments_v1)),
    ('legacy_ref', 'dropped', NULL, 'string', (SELECT count(legacy_ref) FROM lake_payments_v1))
) t(column_name, change, source_type, lake_type, lake_values)
