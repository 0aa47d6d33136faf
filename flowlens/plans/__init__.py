"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Where a query can be expressed in plain SQL, the
matching ``*_sql`` module provides a DuckDB equivalent, and the tests check that both return the same result.
"""
