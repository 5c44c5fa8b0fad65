"""Predefined queries over a directory of tables. Each takes a SparkSession and the directory, and returns a DataFrame.

The queries call the library's operators and jobs with fixed parameters for the hospital tables described in the
README, and also serve as minimal usage examples. All writes go to the current run's scratch space. Where a query
can be expressed in SQL, the matching ``_sql`` module provides a DuckDB equivalent as an independent check.
"""
