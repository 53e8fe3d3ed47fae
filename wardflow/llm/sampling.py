"""Bounded, deterministic text samples for training classifiers."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    lit,
    lower,
    octet_length,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)

from wardflow.operators.dedup import keep_first
from wardflow.session import materialize

# Samples are bounded in size, so their partition count does not need to scale with the input.
SAMPLE_PARTITIONS = 8

_SHINGLE_WORDS = 5


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` rows by a hash of ``key``, or return all rows if there are at most that many."""
    return df.filter(_hash_to_unit_interval(key) * df.count() < max_rows)


def deduplicate_by_minhash(texts_df: DataFrame) -> DataFrame:
    """Keep one row for each combination of the minimum shingle hash of ``text`` and all other columns.

    Near-duplicates usually share that hash. If left in a sample, they would make their rare words look typical of
    their class.
    """
    shingle_hashes = transform(
        "words", lambda _, index: xxhash64(F.slice("words", index + 1, _SHINGLE_WORDS))
    )
    hashed_df = texts_df.withColumn("words", split(lower("text"), r"\s+")).withColumn(
        "family", array_min(shingle_hashes)
    )
    return keep_first(
        hashed_df.drop("words"),
        ["family", *texts_df.drop("text").columns],
        [_hash_to_unit_interval("text")],
    ).drop("family")


def limit_distinct_texts(
    texts_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Take distinct rows of a downsampled DataFrame in ``text`` hash order, up to ``max_rows`` and ``max_bytes``.

    Any text larger than a quarter of ``max_bytes`` is skipped.
    """
    distinct_df = texts_df.filter(octet_length("text") <= max_bytes // 4).distinct()
    materialized_df = materialize(distinct_df.repartition(SAMPLE_PARTITIONS))
    candidates = (
        materialized_df.select(
            _hash_to_unit_interval("text").alias("draw"), octet_length("text")
        )
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    cumulative_bytes = accumulate(size for _, size in candidates)
    hash_cutoff = max(
        (
            text_hash
            for (text_hash, _), total in zip(candidates, cumulative_bytes)
            if total <= max_bytes
        ),
        default=-1.0,
    )
    return materialized_df.filter(_hash_to_unit_interval("text") <= hash_cutoff)


def _hash_to_unit_interval(key: str) -> Column:
    """Map the column ``key`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(key, lit("sample")), 11) / 2.0**53
