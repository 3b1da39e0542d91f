"""Column-level expressions; all run as native Spark expressions."""
