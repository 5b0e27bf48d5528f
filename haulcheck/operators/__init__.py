"""Table operators built from DataFrame aggregations, joins and windows."""
