"""Helpers for reading streaming sources and running streaming queries that write to the warehouse."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from wardflow.schema import INPUT_SCHEMAS
from wardflow.sources.storage import escape_glob
from wardflow.sources.warehouse import CHECKPOINTS, Warehouse

# Limit the micro-batch size so that little work is lost if a query stops while processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3

# Without a watermark, state grows with the number of distinct keys, so keep it on disk instead of the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes every file once, regardless of its age on arrival."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d"
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet input ``name`` as a stream with its declared schema."""
    # A file stream source rejects a single-file path, so use a glob, which matches either a file or a directory.
    return (
        create_stream_reader(spark)
        .schema(INPUT_SCHEMAS[name])
        .parquet(f"{escape_glob(str(data_dir))}/{{{name}}}.parquet")
    )


def append_to_parquet(
    rows: DataFrame, warehouse: Warehouse, layer: str, name: str, interval: str | None
) -> DataFrame:
    """Append a stream to a Parquet sink and return the table. The sink's commit log ensures exactly-once output."""
    _run_query(
        rows.writeStream.format("parquet").option(
            "path", warehouse.folder(layer, name)
        ),
        warehouse,
        name,
        interval,
    )
    return warehouse.table(layer, name, if_absent=rows.schema)


def run_foreach_batch(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str,
    interval: str | None,
) -> None:
    """Call ``write_batch`` on each micro-batch. It must be idempotent, as a batch may be replayed after a restart."""
    _run_query(
        rows.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        warehouse,
        name,
        interval,
    )


def _run_query(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock, _apply_state_store_defaults(warehouse.spark):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", warehouse.folder(CHECKPOINTS, name))
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any :data:`STATE_SETTINGS` not set on the session. A query copies them when it starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
