"""haulcheck: move tables between systems with Spark and check that they arrived intact."""
