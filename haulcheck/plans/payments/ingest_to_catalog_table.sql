-- The catalog table after a replacing load holds exactly the source rows.
SELECT * FROM source_payments
