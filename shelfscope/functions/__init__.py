"""Column expressions, all built from native Spark SQL functions."""
