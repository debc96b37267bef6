"""Read student records and store results on any file system supported by Spark."""
