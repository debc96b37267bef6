"""Batch jobs that maintain stored tables.

Each job writes to an `output` directory, is safe to rerun after an interruption, and returns the
data read back from that directory. If `output` is omitted, the job writes to a new directory under
`spark.checkpoint.dir`.
"""
