"""Reports over job requests, the run ledger, run records, driver polls and hosts."""
