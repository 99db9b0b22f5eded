"""Predefined queries over a directory of flat Parquet tables.

Each query is a function of ``(spark, data_dir)`` that composes sources, operators and jobs. Any output it
writes goes to a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, an
adjacent constant ending in ``_SQL`` holds the DuckDB equivalent, and the tests compare the two results.
"""
