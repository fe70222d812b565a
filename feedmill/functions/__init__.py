"""Column functions: each takes Columns and returns a Column composed of built-in Spark expressions."""
