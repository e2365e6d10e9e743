"""Column expressions used by the jobs (all built-in Spark functions)."""
