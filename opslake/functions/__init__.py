"""Column expressions for parsing the feeds, using only built-in Spark functions."""
