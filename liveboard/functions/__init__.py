"""Column expressions for compact timestamps and comment text, using only Spark built-ins."""
