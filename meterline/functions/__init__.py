"""Column builders: pure Spark expressions with no actions."""
