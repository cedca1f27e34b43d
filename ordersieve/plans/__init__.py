"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_root``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB
reference queries for the corresponding job module, which the tests use to verify the job results.
"""
