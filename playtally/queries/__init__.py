"""Predefined queries over a directory of Parquet tables. Each is a function taking ``(spark, folder)``.

Queries run the library's jobs with default settings and write any output files to a new path in
the shared checkpoint directory. Where possible, a ``NAME_sql`` module provides a DuckDB SQL
reference implementation of ``NAME``; the tests compare their results.
"""
