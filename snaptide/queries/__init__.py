"""Predefined queries over a directory of Parquet datasets. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job writes to a new store in the session's shared directory and reads the result back.
Queries that can be expressed in DuckDB have a ``.sql`` file of the same name alongside them.
"""
