-- The lake copy after an ingest holds exactly the source rows.
SELECT * FROM source_payments
