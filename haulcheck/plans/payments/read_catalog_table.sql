-- The catalog table read back by name.
SELECT * FROM source_payments
