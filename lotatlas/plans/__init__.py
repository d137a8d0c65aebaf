"""Runnable jobs and queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A data directory contains `<table>.parquet` for the tables in `sources.tables`; a store or a snapshot also works.
Jobs that modify tables take a `store_dir`, and jobs that publish a result take an `output_dir`. Both
default to a new directory under `spark.checkpoint.dir`, so the data directory is never modified.

The `.sql` files next to the queries are equivalent DuckDB implementations, and the tests compare their results.
"""
