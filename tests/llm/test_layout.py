"""Tests for jump consistent hashing, row indexing of large groups, and length bucketing."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from tests.llm import brute_force, corpus
from wardflow.llm import packing, sharding
from wardflow.llm.rows import with_shuffled_index


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    for key, *actual in keys_df.select(
        "key", *(sharding.jump_hash(col("key"), n) for n in shard_counts)
    ).collect():
        assert actual == [
            brute_force.jump_hash(key, num_shards) for num_shards in shard_counts
        ]
    with pytest.raises(ValueError, match="number of shards"):
        sharding.jump_hash(col("key"), 0)


def test_shards_are_balanced_and_resharding_moves_minimal_rows(spark):
    ids_df = spark.range(30_000).toDF("doc_id")
    shard_sizes = dict(
        sharding.assign_shards(ids_df, 10).groupBy("shard").count().collect()
    )
    assert shard_sizes == pytest.approx(dict.fromkeys(range(10), 3000), rel=0.07)
    moved_counts = dict(
        sharding.find_moved_rows(ids_df, 10, 12).groupBy("new_shard").count().collect()
    )
    assert moved_counts == pytest.approx({10: 2500, 11: 2500}, rel=0.07)


def test_write_shards_preserves_rows_and_overwrites_existing_shard_column(
    spark, tmp_path
):
    df = spark.range(200).selectExpr("int(nullif(id, 7)) AS doc_id", "'old' AS shard")
    sharding.write_shards(df, str(tmp_path / "shards"), 3)
    expected_df = sharding.assign_shards(
        df.withColumn("doc_id", col("doc_id").cast("bigint")), 3
    )
    assert Counter(spark.read.parquet(str(tmp_path / "shards")).collect()) == Counter(
        expected_df.collect()
    )


def test_shuffled_index_parallelizes_large_group_and_is_stable_across_partitionings(
    spark, many_small_tasks
):
    df = spark.range(9000).selectExpr("id", "'only' AS group")
    indexed_rows = (
        with_shuffled_index(df, "group", col("id"), "place")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.place for row in indexed_rows) == list(range(9000))
    assert max(Counter(row.task for row in indexed_rows).values()) < 1500
    repartitioned_rows = with_shuffled_index(
        df.repartition(5), "group", col("id"), "place"
    ).collect()
    assert {row[:3] for row in indexed_rows} == set(map(tuple, repartitioned_rows))


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), max_size=11),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    def count_padded_tokens(boundaries) -> int:
        return sum(
            count * min(edge for edge in boundaries if edge >= length)
            for length, count in histogram.items()
        )

    actual = packing.find_optimal_boundaries(histogram, num_buckets)
    candidates = combinations(sorted(histogram), min(num_buckets, len(histogram)))
    assert actual == sorted(set(actual)) and len(actual) <= num_buckets
    assert count_padded_tokens(actual) == min(
        count_padded_tokens(edges)
        for edges in candidates
        if not edges or edges[-1] == max(histogram)
    )


def test_batches_preserve_all_token_ids_and_are_right_padded(spark):
    texts = [None, *(corpus.prose(seed, 3 * seed) for seed in range(25))]
    batches = packing.build_padded_batches(
        corpus.make_docs_df(spark, texts), 64, 3, 200, pad_id=-1
    ).collect()
    actual_chunks = []
    for batch in batches:
        assert (
            len({len(ids) for ids in batch.input_ids}) == 1
            and sum(map(len, batch.input_ids)) <= 200
        )
        for doc_id, length, ids in zip(batch.doc_ids, batch.lengths, batch.input_ids):
            assert set(ids[length:]) <= {-1}
            actual_chunks.append((doc_id, ids[:length]))
    tokenized_docs = enumerate(corpus.reference_token_ids(texts))
    expected_chunks = [
        (doc_id, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual_chunks) == sorted(expected_chunks)


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="token budget"):
        packing.plan_batches(
            corpus.make_docs_df(spark, ["a"]), max_length=100, token_budget=99
        )
