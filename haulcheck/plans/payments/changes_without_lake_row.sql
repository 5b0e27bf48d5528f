-- Change records whose key has no non-null row in the lake copy.
SELECT change_id, payment_id, changed_at FROM payment_changes c
WHERE NOT EXISTS (SELECT 1 FROM lake_payments l WHERE l.payment_id = c.payment_id)
