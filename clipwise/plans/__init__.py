"""Batch jobs that read tables, apply operators and write results.

Jobs take their input and output directories as arguments. Functions with the signature ``(spark, data_dir)`` are
predefined queries: they use the default settings and write any output to a new scratch directory. Each ``*_sql``
module is a DuckDB SQL reference implementation of its sibling module, which the tests compare results against.
"""
