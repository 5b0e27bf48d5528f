"""Jobs: ingest, caller SQL, run records and the command line."""
