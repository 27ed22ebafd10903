"""Training-data operators: filtering, deduplicating, mixing, formatting and encoding texts.

Every operator takes and returns DataFrames and keeps its own columns apart from the caller's.
The `*_job(spark, data_dir)` functions apply one operator to a whole table.
"""
