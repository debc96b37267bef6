"""Report queries. Each takes a SparkSession, source directory and config, and returns a DataFrame."""
