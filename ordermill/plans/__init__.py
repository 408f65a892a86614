"""Batch jobs that apply operators to warehouse tables.

A job that takes ``(spark, data_dir)`` reads the source tables in that directory and never modifies them. Any output
tables are written to ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds reference DuckDB SQL for the corresponding jobs. The tests compare job output against it.
"""
