"""Versioned storage for a deployment's tables, CSV exports, models and reports.

Outputs are stored at ``<root>/<layer>/<name>/v<number>``. Each write creates a new version and then adds a commit
marker, and readers only see versions with that marker. A failed or interrupted write therefore leaves the previous
data intact, concurrent readers are unaffected, and nothing is renamed or deleted, which matters on object stores.
(Overwriting in place gives none of these guarantees: Spark drops the old table before it writes the new one.)

Tables written by a streaming file sink are not versioned, because the sink maintains its own commit log. Each output
supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.functions.columns import quoted
from wardflow.operators.dedup import overlay
from wardflow.session import new_scratch_dir
from wardflow.sources.csv import read_export, write_csv
from wardflow.sources.storage import Storage

logger = logging.getLogger(__name__)

RAW = "raw"
STAGING = "staging"
ANALYTICS = "analytics"
LAYERS = (RAW, STAGING, ANALYTICS)

CURRENT = "current"
QUARANTINE = "quarantine"
MONITORING = "monitoring"
EXPORTS = "exports"
MODELS = "models"
SCORES = "scores"
REPORTS = "reports"
RESULTS = "results"
CHECKPOINTS = "checkpoints"

# Compact a table after this many upserts to limit the number of change sets that readers must merge.
MAX_CHANGE_SETS = 16

# Compact this many appended parts of one generation into a single part of the next. This keeps the part count low
# for long-running streams, and each row is rewritten only once per generation.
PARTS_PER_MERGE = 16

_PUBLISHED = "_PUBLISHED"
_TABLE_NOTE = "_table.json"
_REPORT = "report.json"
_FILE_SINK_LOG = "_spark_metadata"


class Warehouse:
    """Store versioned outputs under ``root``, which defaults to a new directory in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_dir(spark, "warehouse")
        )
        self._storage = Storage(spark)

    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def names(self, layer: str) -> list[str]:
        """Return the names of the outputs in a layer that have at least one published version."""
        markers = self._storage.find(f"{self.root}/{layer}", f"*/v*/{_PUBLISHED}")
        return sorted({marker.partition("/")[0] for marker in markers})

    def versions(self, layer: str, name: str) -> list[str]:
        """Return the paths of the published versions, oldest first."""
        folder = self.folder(layer, name)
        return [
            f"{folder}/{marker.partition('/')[0]}"
            for marker in self._storage.find(folder, f"v*/{_PUBLISHED}")
        ]

    def current(self, layer: str, name: str) -> str:
        """Return the path of the latest published version."""
        if not (path := self._newest(layer, name)):
            raise FileNotFoundError(
                f"Nothing is published at {self.folder(layer, name)}"
            )
        return path

    @contextmanager
    def new_version(self, layer: str, name: str) -> Iterator[str]:
        """Yield the path for a new version, and publish it if the block exits without an exception."""
        path = self._version(layer, name, self._last_number(layer, name) + 1)
        yield path
        self._storage.write_text(f"{path}/{_PUBLISHED}")

    def replace_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        check: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Replace a table with ``df``, regardless of its previous schema, and return the written data.

        ``check`` validates the written rows before they are published; if it raises, the previous version stays current.
        """
        with self.new_version(layer, name) as path:
            written_df = self._write(df, path, mode="replace")
            if check:
                check(written_df)
        return written_df

    def append(self, df: DataFrame, layer: str, name: str, micro_batch: int) -> None:
        """Append a micro-batch to a table idempotently: a batch replayed after a restart is skipped."""
        latest_path = self._newest(layer, name)
        if latest_path and self._note(latest_path).get("micro_batch") == micro_batch:
            return
        parts, generation = self._parts(latest_path) if latest_path else [], 0
        while (
            len(paths_to_compact := [path for path, gen in parts if gen == generation])
            >= PARTS_PER_MERGE - 1
        ):
            df = df.unionByName(
                self.spark.read.schema(df.schema).parquet(*paths_to_compact)
            )
            parts, generation = [
                part for part in parts if part[0] not in paths_to_compact
            ], generation + 1
        with self.new_version(layer, name) as path:
            self._write(
                df,
                path,
                parts,
                mode="append",
                micro_batch=micro_batch,
                generation=generation,
            )

    def upsert(self, changes_df: DataFrame, layer: str, name: str, key: str) -> None:
        """Insert or replace rows by ``key``, which must be unique in ``changes_df``.

        Only the changes are written; they are merged with the latest full snapshot on read.
        """
        if not (latest_path := self._newest(layer, name)):
            self.replace_table(changes_df, layer, name)
            return
        parts = self._parts(latest_path)
        with self.new_version(layer, name) as path:
            self._write(changes_df, path, parts, mode="upsert", key=key)
        if len(parts) > MAX_CHANGE_SETS:
            self.replace_table(self.table(layer, name), layer, name)

    def table(
        self, layer: str, name: str, if_absent: StructType | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame with the ``if_absent`` schema, or else raise."""
        if self._storage.exists(f"{self.folder(layer, name)}/{_FILE_SINK_LOG}"):
            reader = self.spark.read.schema(if_absent) if if_absent else self.spark.read
            return reader.parquet(self.folder(layer, name))
        if if_absent and not self._newest(layer, name):
            return self.spark.createDataFrame([], if_absent)
        paths = self._live_versions(layer, name)
        metadata = self._note(paths[-1])
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        if metadata["mode"] == "upsert":
            return overlay(
                reader.parquet(paths[0]),
                [reader.parquet(path) for path in paths[1:]],
                metadata["key"],
            )
        return reader.parquet(*paths)

    def superseded(self, layer: str, name: str) -> list[str]:
        """Return the paths of versions that new readers no longer need, for a retention policy to expire."""
        live_paths = set(self._live_versions(layer, name))
        return [
            path
            for path in self.versions(layer, name)
            if path < max(live_paths) and path not in live_paths
        ]

    def create_views(self, layers: Sequence[str] = LAYERS) -> None:
        """Register each table in ``layers`` as the temporary view ``<layer>_<name>`` for use in ``spark.sql``."""
        for layer in layers:
            for name in self.names(layer):
                self.table(layer, name).createOrReplaceTempView(
                    quoted(f"{layer}_{name}")
                )

    def export_csv(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` as a directory of CSV files, replacing the previous export, and return the data read back."""
        with self.new_version(EXPORTS, name) as path:
            write_csv(df, path)
        return read_export(self.spark, path, df.schema)

    def report(self, name: str, **metrics: object) -> None:
        """Log a job's metrics and publish them as a JSON report."""
        report_json = json.dumps(metrics, default=str)
        logger.info("%s: %s", name, report_json)
        with self.new_version(REPORTS, name) as path:
            self._storage.write_text(f"{path}/{_REPORT}", report_json)

    def read_report(self, name: str) -> dict:
        return json.loads(
            self._storage.read_text(f"{self.current(REPORTS, name)}/{_REPORT}")
        )

    def _write(
        self,
        df: DataFrame,
        path: str,
        base_parts: Sequence[tuple[str, int]] = (),
        **metadata: object,
    ) -> DataFrame:
        df.write.parquet(path)
        metadata["builds_on"] = [
            (part.rpartition("/")[2], generation) for part, generation in base_parts
        ]
        self._storage.write_text(
            f"{path}/{_TABLE_NOTE}",
            json.dumps({**metadata, "schema": df.schema.jsonValue()}),
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def _note(self, version_path: str) -> dict:
        """Read a version's metadata. Exports, models and reports have none and always use replace mode."""
        path = f"{version_path}/{_TABLE_NOTE}"
        return (
            json.loads(self._storage.read_text(path))
            if self._storage.exists(path)
            else {"mode": "replace"}
        )

    def _parts(self, version_path: str) -> list[tuple[str, int]]:
        """Return the path and generation of each part of the table as of this version, based on its metadata."""
        folder = version_path.rpartition("/")[0]
        metadata = self._note(version_path)
        base_versions = [] if metadata["mode"] == "replace" else metadata["builds_on"]
        base_parts = [
            (f"{folder}/{part}", generation) for part, generation in base_versions
        ]
        return [*base_parts, (version_path, metadata.get("generation", 0))]

    def _live_versions(self, layer: str, name: str) -> list[str]:
        return [path for path, _ in self._parts(self.current(layer, name))]

    def _version(self, layer: str, name: str, number: int) -> str:
        return f"{self.folder(layer, name)}/v{number:08d}"

    def _last_number(self, layer: str, name: str) -> int:
        return int(
            (self._storage.find_last(self.folder(layer, name), "v[0-9]*") or "v0")[1:]
        )

    def _newest(self, layer: str, name: str) -> str | None:
        paths = (
            self._version(layer, name, number)
            for number in range(self._last_number(layer, name), 0, -1)
        )
        return next(
            (path for path in paths if self._storage.exists(f"{path}/{_PUBLISHED}")),
            None,
        )
