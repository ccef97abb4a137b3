"""Predefined jobs over a directory of Parquet tables.

Every job is a function ``(spark, data_dir, ...) -> DataFrame``. Jobs that persist output take an
``output_dir``; without one they write to a scratch directory kept for the lifetime of the application.
The ``*_sql`` modules provide equivalent DuckDB SQL queries, used as reference implementations in tests.
"""
