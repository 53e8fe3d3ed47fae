"""Batch jobs. Each takes a SparkSession and the input data directory, and returns its result as a DataFrame.

Jobs that write tables, exports, models or reports also take ``output_dir``, the root of a
:class:`~wardflow.sources.warehouse.Warehouse`. It defaults to a new directory under ``spark.checkpoint.dir``.

Each ``<name>_sql`` module holds DuckDB reference queries for the jobs in ``<name>``; tests assert the results match.
"""
