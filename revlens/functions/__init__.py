"""Column expressions: every function takes and returns a pyspark Column."""
