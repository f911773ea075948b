"""Column expressions and small pure helpers; nothing here triggers a Spark job."""
