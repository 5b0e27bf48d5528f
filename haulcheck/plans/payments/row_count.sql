-- Rows read and written for one write to an empty location.
SELECT count(*) AS rows_read, count(*) AS rows_written FROM source_payments
