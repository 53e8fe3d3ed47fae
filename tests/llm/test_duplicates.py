"""Test sort-based deduplication, the trie join and connected components on groups that span multiple tasks."""

import random
from itertools import combinations_with_replacement

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm import brute_force, corpus
from tests.test_large_inputs import simulate_executor_loss
from wardflow.llm import exact_dedup, simhash
from wardflow.llm.components import connected_components
from wardflow.llm.hamming_trie import find_spanning_edges
from wardflow.operators import joins


def test_duplicate_groups_are_merged_across_partitions_and_batches(
    spark, many_small_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    header = "the same long header " * 10
    texts = [
        header + ("hot" if doc_id % 3 else str(doc_id % 90)) + " " * (doc_id % 50)
        for doc_id in range(600)
    ]
    duplicates_df = exact_dedup.find_exact_duplicates(corpus.make_docs_df(spark, texts))
    simulate_executor_loss(spark)
    rows = duplicates_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(600))
    for row in rows:
        group = [
            doc_id
            for doc_id, text in enumerate(texts)
            if text.strip() == texts[row.doc_id].strip()
        ]
        keep_id = max(group, key=lambda doc_id: len(texts[doc_id]))
        assert (row.keep_id, row.group_size, row.kept) == (
            keep_id,
            len(group),
            row.doc_id == keep_id,
        )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda content, bits: F.hex(length(content)))
    docs = corpus.make_docs_df(spark, ["x" * 100 + suffix for suffix in "abab"])
    assert sorted(
        row[:2] for row in exact_dedup.find_exact_duplicates(docs).collect()
    ) == [(0, 0), (1, 1), (2, 0), (3, 1)]


@pytest.mark.parametrize(
    "remove", [exact_dedup.remove_copies, simhash.remove_near_copies]
)
def test_rows_with_same_id_are_deduplicated_by_text(spark, remove):
    first, second, third = map(corpus.prose, range(3))
    rows = [
        (1, first, "b"),
        (1, first, "a"),
        (1, second, "a"),
        (None, second, "a"),
        (None, third, "a"),
    ]
    deduped_rows = remove(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    ).collect()
    assert sorted(map(tuple, deduped_rows), key=repr) == sorted(
        [rows[1], rows[2], rows[4]], key=repr
    )


@pytest.mark.parametrize(
    ("max_distance", "subtrie_keys"), [(3, 150), (1, 10**6), (7, 10**6)]
)
def test_trie_join_components_match_brute_force(spark, max_distance, subtrie_keys):
    rng = random.Random(max_distance)
    keys = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(100)),
        *(rng.getrandbits(56) for _ in range(100)),
    ]
    for _ in range(700):
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        )
    keys_df = spark.createDataFrame(
        pa.table({"key": pa.array(keys, pa.uint64()).view(pa.int64())})
    )

    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(keys_df, max_distance, subtrie_keys).collect()
    ]
    close_pairs = [
        (a, b) for a, b in brute_force.find_close_pairs(keys, max_distance) if a != b
    ]
    assert close_pairs and brute_force.find_component_roots(
        edges
    ) == brute_force.find_component_roots(close_pairs)


@pytest.mark.parametrize("max_distance", [0, 2, 3, 5])
def test_close_pairs_are_found_regardless_of_which_blocks_differ(spark, max_distance):
    rng = random.Random(max_distance)
    keys, close_pairs = [], set()
    for distance in range(1, max_distance + 2):
        for blocks in combinations_with_replacement(range(4), distance):
            bits = [
                16 * block + bit
                for block in range(4)
                for bit in rng.sample(range(16), blocks.count(block))
            ]
            key = rng.getrandbits(64)
            keys += [key, key ^ sum(1 << bit for bit in bits)]
            if distance <= max_distance:
                close_pairs.add(frozenset(keys[-2:]))
    keys_df = spark.createDataFrame(
        pa.table({"key": pa.array(keys, pa.uint64()).view(pa.int64())})
    )
    assert {
        frozenset(node % 2**64 for node in edge)
        for edge in find_spanning_edges(keys_df, max_distance).collect()
    } == close_pairs


def test_dense_cluster_edge_count_is_linear_in_size(spark):
    assert find_spanning_edges(spark.range(4096).toDF("key"), 3).count() == 4095


def test_connected_components_handles_long_path_and_large_star_across_tasks(
    spark, many_small_tasks
):
    path = random.Random(3).sample(range(-500, 500), 60)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1200)),
        (5000, 5001),
        (5001, 5000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), ["node", "other"])
    )
    expected = {
        node: root
        for node, root in brute_force.find_component_roots(edges).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected
