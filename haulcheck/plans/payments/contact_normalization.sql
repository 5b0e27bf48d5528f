-- Cleaned contact fields and account fingerprint.
SELECT payment_id,
       regexp_replace(regexp_replace(payer_name, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g'), '[ \t\n\r\f]+', ' ', 'g') AS name_clean,
       nullif(lower(regexp_replace(payer_email, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g')), '') AS email_clean,
       md5(account_ref) AS account_hash,
       CAST(created_at AS DATE) AS day
FROM source_payments
