"""Column expressions and aggregates. None of these functions trigger a Spark job."""
