"""Predefined queries over a directory of tables. Each is a function of ``(spark, sf_dir)``.

``sf_dir`` contains the tables as ``<name>.parquet``. Queries that write output use a new directory
under ``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with equivalent DuckDB
SQL where possible; the tests compare the two.
"""
