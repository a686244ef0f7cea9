"""Spark job definitions.

Every job is a function `job(spark, data_dir, ...)` that reads the tables in `data_dir` and returns its report
as a DataFrame. Jobs that persist output also take `output_dir`; if it is omitted, they write to a new directory
under `spark.checkpoint.dir`. Each job module has a companion `_sql` module with equivalent DuckDB queries,
which the tests use as reference implementations.
"""
