"""Column expressions used across the models (all built-in Spark functions, no UDFs)."""
