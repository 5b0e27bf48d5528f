-- Versions per payment: the lake row, then each change that differs from the one before it.
WITH lake AS (
    SELECT payment_id, NULL::TIMESTAMPTZ AS moment, status, amount, payer_email,
           row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC NULLS LAST, status NULLS FIRST,
                              amount NULLS FIRST, payer_email NULLS FIRST) AS rn
    FROM lake_payments WHERE payment_id IS NOT NULL
), changes AS (
    SELECT payment_id, changed_at AS moment, status, amount, payer_email,
           row_number() OVER (PARTITION BY payment_id, changed_at ORDER BY change_id DESC) AS rn
    FROM payment_changes
), v AS (
    SELECT * EXCLUDE (rn) FROM lake WHERE rn = 1 UNION ALL SELECT * EXCLUDE (rn) FROM changes WHERE rn = 1
), marked AS (
    SELECT *, row_number() OVER w = 1
              OR (status, amount, payer_email) IS DISTINCT FROM
                 (lag(status) OVER w, lag(amount) OVER w, lag(payer_email) OVER w) AS new
    FROM v WINDOW w AS (PARTITION BY payment_id ORDER BY moment NULLS FIRST)
)
SELECT payment_id, moment AS valid_from, lead(moment) OVER (PARTITION BY payment_id ORDER BY moment NULLS FIRST) AS valid_to,
       status, amount, payer_email
FROM marked WHERE new
