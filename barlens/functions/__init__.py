"""Column-level building blocks shared by the operators (all built-in Spark expressions)."""
