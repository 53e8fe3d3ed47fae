"""Readers for the corpus tables in a data directory. Each reads ``<name>.parquet``, a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.inputs import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` where known, and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))
