"""Deduplication and upserts by key. Null keys are treated as equal.

Every operator here reduces each key to one row per task before the shuffle, so a hot key with a third of all rows
costs no more than any other key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from wardflow.functions.columns import column, quoted
from wardflow.operators.frames import union_all
from wardflow.session import materialize

# Up to this row count, a full sort is cheaper than finding the duplicate keys first.
MAX_SORTED_ROWS = 250_000

# Approximate limit on the rows sorted per task. One input split of a compressed table can hold millions of rows.
MAX_TASK_ROWS = 500_000

# Maximum size, in 64-bit words, of the broadcast bitmap that flags duplicate or changed keys.
BITMAP_WORDS = 2**20


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row in ``order_by`` order.

    Spark plans this as a partial and a final ``WindowGroupLimit``, and column pruning still applies.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_wide_table(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply :func:`keep_first` to a wide table that is cheap to rescan, avoiding a shuffle of rows with unique keys.

    A scan of the key columns builds a bitmap of duplicate key hashes, and only rows that match it are sorted and
    shuffled. A false positive just sorts a unique row unnecessarily, so the result is exact. If there are many
    duplicates, as when an extract is delivered twice, they are first repartitioned across more tasks.
    """
    if df.count() <= MAX_SORTED_ROWS:
        return keep_first(df, keys, order_by)
    hashed = _with_hash(df, keys)
    unique_df, candidate_df = _split_by_candidate_hashes(
        hashed, hashed.groupBy("_hash").count().filter("count > 1")
    )
    return unique_df.union(
        keep_first(_rebalance_if_oversized(candidate_df), keys, order_by)
    )


def _rebalance_if_oversized(df: DataFrame) -> DataFrame:
    """Repartition evenly if any partition has more than ``MAX_TASK_ROWS`` rows.

    Partitions by a hash of the row and its partition id, because round-robin repartitioning would sort the rows first.
    """
    part_id = spark_partition_id()
    largest, total = (
        df.select(part_id.alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    if (largest or 0) <= MAX_TASK_ROWS:
        return df
    hash_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    return df.repartition(
        math.ceil(total / MAX_TASK_ROWS), xxhash64(part_id, *hash_cols)
    )


def _with_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_hash", xxhash64(*map(column, keys)))


def _split_by_candidate_hashes(
    hashed: DataFrame, marks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows Bloom-filter style: those whose ``_hash`` is definitely not in ``marks``, then possible matches."""
    word_index = pmod(shiftright("_hash", 6), BITMAP_WORDS)
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    bitmap = materialize(
        marks.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    joined = hashed.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_hit = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    unmatched_df, candidate_df = (
        joined.filter(cond).drop("_hash", "_word", "_bits")
        for cond in (~is_hit, is_hit)
    )
    return unmatched_df, candidate_df


def deduplicate_unordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate an unordered source by ``keys``, keeping one entire row per key and its row count as ``copies``.

    Keeps the minimum row, so the result is deterministic across task retries.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    agg_df = df.groupBy(*map(quoted, keys)).agg(
        F.min(struct(*value_cols)).alias("_row"), count("*").alias("copies")
    )
    return agg_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        ),
        "copies",
    )


def overlay(base: DataFrame, change_sets: Sequence[DataFrame], key: str) -> DataFrame:
    """Upsert ``change_sets`` into ``base`` by ``key``, with later change sets taking precedence.

    ``key`` must be unique within each DataFrame. For a large ``base``, only rows that match a bitmap of the changed
    keys go through the anti join.
    """
    changes = change_sets[0]
    if len(change_sets) > 1:
        history = union_all(
            df.withColumn("_age", lit(age))
            for age, df in enumerate(reversed(change_sets))
        )
        changes = keep_first(history, [key], ["_age"]).drop("_age")
    changed_keys = changes.select(column(key).alias("_changed"))
    is_changed = column(key).eqNullSafe(col("_changed"))
    if (
        base.schema[key].dataType != changes.schema[key].dataType
        or base.count() <= MAX_SORTED_ROWS
    ):
        return base.join(changed_keys, is_changed, "left_anti").unionByName(changes)
    unchanged_df, candidate_df = _split_by_candidate_hashes(
        _with_hash(base, [key]), _with_hash(union_all(change_sets), [key])
    )
    return unchanged_df.union(
        candidate_df.join(changed_keys, is_changed, "left_anti")
    ).unionByName(changes)
