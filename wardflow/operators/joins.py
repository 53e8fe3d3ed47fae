"""Joins between a large, possibly skewed fact table and a lookup table of unknown size."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from wardflow.operators.sketches import approx_frequent_values
from wardflow.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# A key with at least this fraction of the rows is hot and is split into salt buckets of about that size.
HOT_SHARE = 0.0005


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join on ``key``, assuming at most a few rows per key in ``lookup_df``. Null keys never match.

    The lookup is materialized and its size estimated first. A small lookup is broadcast to avoid shuffling the fact
    table. A large one uses a shuffle join, with hot and null keys salted unless ``fact_df`` is streaming.
    """
    lookup_df = materialize(lookup_df.filter(col(key).isNotNull()))
    if _estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return fact_df.join(broadcast(lookup_df), key, how)
    return (
        fact_df.join(lookup_df, key, how)
        if fact_df.isStreaming
        else _salted_join(fact_df, lookup_df, key, how)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size by serializing rows to JSON, which overestimates numbers but accounts for strings of any length."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join with salting. There are at most ``1 / HOT_SHARE`` hot keys and twice that many lookup replicas in total."""
    hot_keys_df = approx_frequent_values(fact_df, [key], HOT_SHARE).select(
        col("value").alias(key),
        ceil(col("row_count") / col("total_rows") / HOT_SHARE).alias("_parts"),
    )
    hot_keys_df = broadcast(materialize(hot_keys_df))
    num_buckets = coalesce("_parts", lit(1))

    # Salt by partition ID: unlike a hash, it spreads exact duplicates, and it is stable across task retries.
    partition_id = spark_partition_id()
    salt = when(col(key).isNull(), partition_id).otherwise(partition_id % num_buckets)
    salted_df = (
        fact_df.join(hot_keys_df, key, "left").withColumn("_salt", salt).drop("_parts")
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.drop("_parts"), [key, "_salt"], how).drop(
        "_salt"
    )
