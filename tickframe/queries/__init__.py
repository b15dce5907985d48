"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The queries use fixed settings and show how to compose operators and jobs. Those that write output use a new directory
under ``spark.checkpoint.dir`` and return the data read back from it. The ``*_sql`` modules provide equivalent
DuckDB SQL as a reference for the tests.
"""
