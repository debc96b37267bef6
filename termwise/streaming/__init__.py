"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Corrections to student records can arrive months late and must all be applied, so none of these
jobs sets a watermark. State that is one small row per key is kept off-heap in RocksDB. Where state
would grow with the input, the stored table is used in place of the state store.
"""
