-- Payments created at or after the cut-off, landed unchanged.
SELECT * FROM source_payments WHERE created_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
