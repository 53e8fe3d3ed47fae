"""Spark session setup, the session's shared scratch directory and concurrent job execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.storage import Storage

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job can exceed Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression takes seconds on plans with fifty columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them, so any session works."""
    builder = SparkSession.builder.appName("wardflow").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory that is accessible to all executors and survives executor loss.

    On a cluster it must be configured with ``spark.checkpoint.dir``. Only local mode may leave it unset.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not scratch_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder on storage that all executors share"
                )
            scratch_dir = tempfile.mkdtemp(prefix="wardflow-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path like :func:`new_scratch_dir`, but delete its contents when the application exits."""
    return (
        f"{Storage(spark).scratch_folder(get_shared_scratch_dir(spark), prefix)}/data"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared scratch directory, where it survives executor loss."""
    get_shared_scratch_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that downstream reads of wide tables can prune columns."""
    path = new_temp_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.select(key).rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], limit: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and tags. After a failure, any that have not started are cancelled.
    """
    with ThreadPoolExecutor(max_workers=limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
