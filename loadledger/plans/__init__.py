"""Named queries: functions of ``(spark, data_dir)`` that run one job or report over a directory of input tables.

Each ``*_sql`` module provides DuckDB reference queries that the tests compare with the matching PySpark module.
"""
