-- Broken links between ledger, run records and driver polls.
SELECT DISTINCT kind, ref FROM (
    SELECT 'ledger_without_record' AS kind, id AS ref FROM run_ledger l
    WHERE NOT EXISTS (SELECT 1 FROM run_records r WHERE r.runId = l.id)
    UNION ALL
    SELECT 'record_without_ledger', runId FROM run_records r
    WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.id = r.runId)
    UNION ALL
    SELECT 'ledger_without_driver', id FROM run_ledger WHERE driver_id IS NULL
    UNION ALL
    SELECT 'driver_without_polls', driver_id FROM run_ledger l
    WHERE driver_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM driver_status d WHERE d.driver_id = l.driver_id))
