"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and an output folder, and returns the started query. Late data is never
dropped. Functions that take ``(spark, data_dir)`` replay a stored table through a job and return its final table.
"""
