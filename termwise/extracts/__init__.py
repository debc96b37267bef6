"""Common extracts from the student records: short, single-purpose queries to run as is or adapt."""
