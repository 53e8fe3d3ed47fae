"""Write a table deterministically as a directory of files sorted by key, and read it back.

Rows are range-partitioned into ranges of about equal size, and each task writes the files for one range. The ranges
depend only on the data, not on the input partitioning or the cluster size.

Each task attempt writes to unique staging paths, so failed or duplicate attempts are harmless. Spark keeps the output
of one attempt per task; its files are renamed, the manifest is written, and a marker file commits the directory.
Readers rely on the manifest of a committed directory. Tasks access storage through ``pyarrow.fs``.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.functions.columns import constant
from wardflow.session import materialize
from wardflow.sources.storage import Storage

RANGE_BYTES = 32 * 1024 * 1024

# Past this limit, ranges grow in size instead of number, which bounds the key sample used to choose their boundaries.
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 32

MANIFEST = "manifest"
COMMIT_MARKER = "_COMMITTED"

# Opens a staged output file that is renamed to the given name on commit.
FileFactory = Callable[[str], pa.NativeFile]

# Takes a range id, its sorted rows and a file factory, and yields manifest entries for the files it writes.
RangeWriter = Callable[[int, Iterator[pa.RecordBatch], FileFactory], Iterator[dict]]

# Fixed overhead added to each row's size, so that empty rows are also spread across ranges.
_ROW_OVERHEAD_BYTES = 64

_BUFFER_BYTES = 1024 * 1024


def sort_key(id_col: str, *content_cols: str) -> Column:
    """Build a total-order sort key: integer id first, nulls last, with ties broken by a content hash."""
    return struct(
        isnull(id_col).alias("unnamed"),
        coalesce(col(id_col).cast("bigint"), lit(0)).alias("id"),
        xxhash64(*content_cols).alias("content_hash"),
    ).alias("sort_key")


def compute_range_boundaries(
    sizes: DataFrame, range_bytes: int = RANGE_BYTES
) -> list[dict]:
    """Return the ``sort_key`` values that split rows of the given ``size`` into ranges of about ``range_bytes``.

    Rows are sampled by key hash, with probability proportional to their size. ``sizes`` is scanned twice.
    """
    weight = col("size").cast("bigint") + _ROW_OVERHEAD_BYTES
    total_bytes = sizes.agg(F.sum(weight)).first()[0] or 0
    num_ranges = min(math.ceil(total_bytes / range_bytes), MAX_RANGES)
    if num_ranges < 2:
        return []
    uniform_hash = shiftrightunsigned(xxhash64("sort_key"), 11) / 2.0**53
    sample = (
        sizes.where(
            uniform_hash * total_bytes < weight * (num_ranges * SAMPLES_PER_RANGE)
        )
        .select("sort_key.*")
        .distinct()
        .toArrow()
    )
    sorted_sample = sample.sort_by(
        [(name, "ascending") for name in sample.column_names]
    )
    boundary_indices = sorted(
        {len(sorted_sample) * i // num_ranges for i in range(1, num_ranges)} - {0}
    )
    return sorted_sample.take(pa.array(boundary_indices, pa.int64())).to_pylist()


def write_file_set(
    df: DataFrame,
    boundaries: Sequence[dict],
    output_dir: str,
    write_range: RangeWriter,
    entry_schema: str,
) -> DataFrame:
    """Write ``df``, which must have a :func:`sort_key` column, to a new ``output_dir`` and return the manifest."""
    spark = df.sparkSession
    storage = Storage(spark)
    if storage.exists(output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    root = storage.qualified(output_dir)
    sorted_df = df.repartitionById(
        len(boundaries) + 1, _range_partition_id(boundaries)
    ).sortWithinPartitions("sort_key")

    with storage.temporary_folder(root, "_staging") as staging_dir:
        entries = materialize(
            _write_staged_files(sorted_df, staging_dir, write_range, entry_schema)
        )
        _commit_staged_files(
            entries.select(explode("staged").alias("name", "temporary")), root
        )
    entries.drop("staged").orderBy("file").write.json(f"{output_dir}/{MANIFEST}")
    storage.write_text(f"{output_dir}/{COMMIT_MARKER}")
    return read_manifest(spark, output_dir, entry_schema)


def read_manifest(spark: SparkSession, directory: str, entry_schema: str) -> DataFrame:
    """Read the manifest of a committed directory, adding the fully qualified ``path`` of each ``file``."""
    storage = Storage(spark)
    if not storage.exists(f"{directory}/{COMMIT_MARKER}"):
        raise FileNotFoundError(f"Nothing is committed at {directory}")
    entries = spark.read.schema(entry_schema).json(
        f"{directory}/{MANIFEST}", mode="FAILFAST"
    )
    return entries.withColumn(
        "path", concat(lit(f"{storage.qualified(directory)}/"), "file")
    )


def read_files(
    entries: DataFrame, read_entry: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Return the rows that ``read_entry`` yields for each manifest entry, using one task per entry."""
    entries = materialize(entries)
    return flat_map_batches(
        entries.repartition(max(entries.count(), 1)),
        lambda batch: chain(*map(read_entry, batch)),
        schema,
    )


def flat_map_batches(
    df: DataFrame, func: Callable[[list[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the batches of ``df``, emitting size-bounded batches. Input rows should be small."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in chain.from_iterable(func(batch.to_pylist()) for batch in batches):
            buffer.append(row)
            buffer_size += _ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row.values() if hasattr(value, "__len__")
            )
            if buffer_size >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def open_file(path: str) -> pa.NativeFile:
    """Open a fully qualified path for reading inside a task."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem and path. Hadoop omits URI escaping and uses ``s3a`` for S3."""
    uri_prefix, uri_path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)(/.*)", path, re.DOTALL
    ).groups()
    file_system, base_path = fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", uri_prefix) + "/"
    )
    return file_system, base_path.rstrip("/") + uri_path


def _range_partition_id(boundaries: Sequence[dict]) -> Column:
    """Compute a row's partition id by binary search, as the number of boundaries at or below its ``sort_key``."""
    boundary_array = constant(
        list(boundaries),
        "array<struct<unnamed: boolean, id: bigint, content_hash: bigint>>",
    )
    steps = constant(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= col("sort_key"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _write_staged_files(
    sorted_df: DataFrame, staging_dir: str, write_range: RangeWriter, entry_schema: str
) -> DataFrame:
    """Stage each range's files and return the manifest entries, with a ``staged`` map of file name to staging path."""
    schema = StructType.fromDDL(f"{entry_schema}, staged map<string, string>")
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staged_paths = {}

        def create_file(name: str) -> pa.NativeFile:
            staged_paths[name] = f"{staging_dir}/{name}.{uuid.uuid4().hex}.tmp"
            file_system, fs_path = _resolve_filesystem(staged_paths[name])
            return file_system.open_output_stream(
                fs_path, compression=None, buffer_size=_BUFFER_BYTES
            )

        if first_batch := next(batches, None):
            for entry in write_range(
                TaskContext.get().partitionId(),
                chain([first_batch], batches),
                create_file,
            ):
                yield pa.RecordBatch.from_pylist(
                    [entry | {"staged": list(staged_paths.items())}], arrow_schema
                )
                staged_paths.clear()

    return sorted_df.mapInArrow(write_partition, schema)


def _commit_staged_files(files: DataFrame, root: str) -> None:
    """Move staged files to their final paths. Idempotent: a retried task skips files that were already moved."""

    def rename_files(batch: list[dict]) -> Iterator[dict]:
        file_system, output_dir = _resolve_filesystem(root)
        for file in batch:
            target = posixpath.join(output_dir, file["name"])
            if not file_system.get_file_info(target).is_file:
                file_system.move(_resolve_filesystem(file["temporary"])[1], target)
            yield file

    flat_map_batches(files, rename_files, "name string").write.format("noop").mode(
        "append"
    ).save()
