"""Sort-based exact deduplication of a corpus.

Normalised texts are range-partitioned on sampled boundaries, each partition is sorted (spilling to disk if needed),
and adjacent texts are compared in full. A hash collision can never make two texts count as duplicates.

The partition key holds only a text's prefix, its digest and its rank among its duplicates. This keeps the sample small
for long texts, and lets a boundary fall inside a huge duplicate group, spreading it over many tasks to avoid skew.
Runs of equal texts that cross a boundary are merged afterwards, again by comparing their full bytes.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_replace,
    sha2,
    substring,
    unhex,
    when,
)

from wardflow.llm.rows import ROW_KEY, select_by_row_key, row_key
from wardflow.operators.joins import join_lookup
from wardflow.session import materialize

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

SORT_PREFIX_BYTES = 64


def without_white_space(text: Column) -> Column:
    return regexp_replace(text, WHITE_SPACE, "")


def find_exact_duplicates(docs: DataFrame, normalize=without_white_space) -> DataFrame:
    """Assign each row of ``docs`` to a duplicate group by the bytes of its text after ``normalize``.

    Each group keeps the row with the most code points in its original text, breaking ties by smallest id, nulls last.
    The result has one row per input row, with ``doc_id``, the kept row's id as ``keep_id``, ``group_size``, ``kept``,
    the SHA-256 ``digest`` of the normalised text, and ``row_key``. Null, empty and blank texts form one group. Exactly
    one row per group is ``kept``, even among identical rows. Texts of any length are compared in full. Other columns
    are dropped, and empty input produces empty output.
    """
    text = coalesce("text", lit(""))
    normalized = docs.select(
        "doc_id",
        row_key(),
        length(text).alias("length"),
        normalize(text).cast("binary").alias("content"),
    ).withColumn("digest", unhex(sha2("content", 256)))

    content_keys = [substring("content", 1, SORT_PREFIX_BYTES), "digest"]
    tiebreakers = [desc("length"), ROW_KEY]
    sorted_df = (
        normalized.repartitionByRange(*content_keys, *tiebreakers)
        .sortWithinPartitions(*content_keys, "content", *tiebreakers)
        .drop("length")
    )
    template = sorted_df.selectExpr(
        "*",
        "doc_id AS keep_id",
        "0L AS group_size",
        "true AS kept",
        "bigint(NULL) AS seam",
    )
    runs = materialize(
        sorted_df.mapInArrow(_mark_duplicate_runs, template.schema.toNullable())
    )
    return _merge_boundary_runs(runs)


def remove_copies(docs: DataFrame, normalize=without_white_space) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that :func:`find_exact_duplicates` marks as ``kept``."""
    return select_by_row_key(
        docs, find_exact_duplicates(docs, normalize).filter("kept")
    )


def _mark_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare adjacent sorted rows and annotate each row with its run of equal texts.

    The first and last runs of a batch may cross the batch boundary. Each gets a boundary id in ``seam`` that increases
    with the sort order, and only the first rows of these runs retain their ``content``.
    """
    boundary_ids = itertools.count(TaskContext.get().partitionId() << 32, 2)
    for batch, first_boundary_id in zip(filter(len, batches), boundary_ids):
        content = batch["content"]
        is_run_start = np.r_[
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        ]
        run_ids = np.cumsum(is_run_start) - 1
        is_interior = (run_ids > 0) & (run_ids < run_ids[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                ROW_KEY: batch[ROW_KEY],
                "content": content.take(
                    pa.array(np.arange(len(batch)), mask=is_interior | ~is_run_start)
                ),
                "digest": batch["digest"],
                "keep_id": batch["doc_id"].take(np.flatnonzero(is_run_start)[run_ids]),
                "group_size": np.bincount(run_ids)[run_ids],
                "kept": is_run_start,
                "seam": pa.array(
                    first_boundary_id + np.minimum(run_ids, 1), mask=is_interior
                ),
            }
        )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge boundary runs with equal text, keeping the first row of the earliest run and summing the group sizes."""
    run_starts = materialize(
        runs.filter(isnotnull("content")).select(
            "content", "seam", "keep_id", "group_size"
        )
    )
    groups = run_starts.groupBy("content").agg(
        F.min("seam").alias("first_seam"),
        min_by("keep_id", "seam").alias("first_id"),
        F.sum("group_size").alias("joint_size"),
    )
    boundary_groups = (
        run_starts.select("content", "seam").join(groups, "content").drop("content")
    )
    return join_lookup(runs.drop("content"), boundary_groups, "seam", "left").select(
        "doc_id",
        when(isnull("seam"), col("keep_id"))
        .otherwise(col("first_id"))
        .alias("keep_id"),
        coalesce("joint_size", "group_size").alias("group_size"),
        (col("kept") & col("seam").eqNullSafe(col("first_seam"))).alias("kept"),
        "digest",
        ROW_KEY,
    )
