"""Hamming-distance self-join of 64-bit keys using a binary trie.

A trie node represents the keys that share a prefix. The traversal tracks pairs of nodes, starting with the root paired
with itself, and expands each pair into the pairs of its children. The distance between two prefixes never decreases
with depth, so a pair and all its descendants are pruned as soon as it exceeds the distance budget.

If the full budget were available at the root, every node would be paired with hundreds of others. But when keys are
viewed as a ring of four blocks, two close keys always have a starting block from which their cumulative distance never
exceeds a proportional share of the budget (the pigeonring principle of Qin and Xiao, 2018). So one trie is built per
rotation, and the budget grows block by block: a budget of 3 allows 0, 1, 2 and 3 bits up to depths 16, 32, 48 and 64.
No pair is missed, and in the top 16 levels a node is paired only with itself.

Spark traverses the top of the trie, with node pairs as rows, until both nodes of a pair fit in a task. Oversized nodes
are expanded further. Tasks then traverse the remaining subtrie pairs down to their leaves.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from wardflow.llm.components import merge_labels
from wardflow.operators.frames import union_all
from wardflow.operators.joins import join_lookup
from wardflow.session import materialize

# Maximum number of keys in a subtrie assigned to a task.
MAX_SUBTRIE_KEYS = 2**19

# Keys are split into this many blocks, with one trie for the rotation that starts at each block.
NUM_ROTATIONS = 4
BLOCK_BITS = 64 // NUM_ROTATIONS

# Number of trie levels that Spark descends per iteration.
STRIDE_BITS = 4

# Maximum number of node pairs that a task expands at a time.
MAX_FRONTIER_PAIRS = 2**15


class Trie(NamedTuple):
    """A path-compressed binary trie over sorted distinct keys. The root is node 0.

    Each node stores the index (``position``) and value (``key``) of its smallest key. Its keys share all but the lowest
    ``open_bits`` bits. Its children are ``first_child`` and ``first_child + 1``; a leaf has ``open_bits`` equal to 0.
    """

    position: np.ndarray
    key: np.ndarray
    open_bits: np.ndarray
    first_child: np.ndarray


def find_spanning_edges(
    keys: DataFrame, max_distance: int, max_subtrie_keys: int = MAX_SUBTRIE_KEYS
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect two ``key`` values if and only if a path of close pairs does.

    Two keys are close if their Hamming distance is at most ``max_distance``. Every close pair is visited, but each task
    emits only a spanning forest of the pairs it finds, so the edge count of a dense cluster is linear in its size.
    """

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, left, right in zip(
                batch["turn"].to_pylist(), batch["left_keys"], batch["right_keys"]
            ):
                nodes, roots = _build_spanning_forest(
                    left.values.to_numpy(),
                    right.values.to_numpy(),
                    rotation,
                    max_distance,
                )
                if len(nodes):
                    yield pa.record_batch({"node": nodes, "other": roots})

    distinct_keys = materialize(keys.select("key").distinct())
    subtrie_pairs = union_all(
        _subtrie_pairs(
            _explode_rotations(distinct_keys), max_distance, max_subtrie_keys
        )
    )
    return subtrie_pairs.mapInArrow(emit_edges, "node bigint, other bigint")


def prefix_distance_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance for prefixes of length ``depth``, proportional to the blocks they span."""
    return math.ceil(depth / BLOCK_BITS) * max_distance // NUM_ROTATIONS


def build_trie(keys: np.ndarray) -> Trie:
    """Build a trie from sorted distinct unsigned ``keys``, one level at a time."""
    starts = np.array([0])
    stops = np.array([len(keys)])
    num_nodes = 1
    levels = []
    while len(starts):
        open_bits = _bit_length(keys[starts] ^ keys[stops - 1])
        is_internal = open_bits > 0
        levels.append(
            (
                starts,
                keys[starts],
                open_bits,
                num_nodes + 2 * (np.cumsum(is_internal) - 1),
            )
        )
        starts = starts[is_internal]
        stops = stops[is_internal]
        split_bits = open_bits[is_internal] - 1
        splits = np.searchsorted(keys, keys[stops - 1] >> split_bits << split_bits)
        starts = np.column_stack([starts, splits]).ravel()
        stops = np.column_stack([splits, stops]).ravel()
        num_nodes += len(starts)
    return Trie(*map(np.concatenate, zip(*levels)))


def find_close_pairs(
    trie: Trie, left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of close key pairs under the given pairs of disjoint nodes.

    The output includes every pair that stays within the prefix distance budget. The traversal is depth-first over
    bounded batches of node pairs, so memory usage does not depend on the total number of pairs.
    """
    budgets = np.array(
        [
            prefix_distance_budget(64 - open_bits, max_distance)
            for open_bits in range(65)
        ]
    )
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        if len(left) > MAX_FRONTIER_PAIRS:
            mid = len(left) // 2
            stack += [(left[:mid], right[:mid]), (left[mid:], right[mid:])]
            continue
        left_open = trie.open_bits.take(left)
        right_open = trie.open_bits.take(right)
        suffix_bits = np.maximum(left_open, right_open)
        within_budget = np.bitwise_count(
            (trie.key.take(left) ^ trie.key.take(right)) >> suffix_bits
        ) <= budgets.take(suffix_bits)

        leaf_pairs = np.flatnonzero(within_budget & (suffix_bits == 0))
        if len(leaf_pairs):
            yield trie.position[left[leaf_pairs]], trie.position[right[leaf_pairs]]
        internal_pairs = np.flatnonzero(within_budget & (suffix_bits > 0))
        if len(internal_pairs):
            left = left.take(internal_pairs)
            right = right.take(internal_pairs)
            shallower = np.where(
                (left_open >= right_open).take(internal_pairs), left, right
            )
            child = trie.first_child.take(shallower)
            deeper = left + right - shallower
            stack.append(
                (np.concatenate([child, child + 1]), np.concatenate([deeper, deeper]))
            )


def _explode_rotations(keys: DataFrame) -> DataFrame:
    """Explode each ``key`` into one row per rotation, rotated left by ``turn`` blocks."""
    rotated_keys = (
        shiftleft("key", bits).bitwiseOR(shiftrightunsigned("key", -bits % 64))
        for bits in range(0, 64, BLOCK_BITS)
    )
    return keys.select(
        posexplode(array(*rotated_keys)).alias("turn", "key")
    ).selectExpr("bigint(turn) AS turn", "key")


def _subtrie_pairs(
    keys: DataFrame, max_distance: int, max_keys: int
) -> Iterator[DataFrame]:
    """For each depth, yield the node pairs that fit in a task, as ``turn``, ``left_keys`` and ``right_keys``.

    A node id is its rotation index followed by its prefix bits. One stride above the leaves, every node fits.
    """
    spark = keys.sparkSession
    # Cost depends on traversing a pair rather than on its size in bytes, so use a fixed number of partitions.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    frontier = spark.range(NUM_ROTATIONS, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    for depth in range(STRIDE_BITS, 64, STRIDE_BITS):
        members = keys.withColumn(
            "node",
            shiftleft("turn", depth).bitwiseOR(shiftrightunsigned("key", 64 - depth)),
        )
        node_sizes = members.groupBy("node").count()
        pairs = materialize(
            _expand_node_pairs(
                frontier,
                node_sizes,
                prefix_distance_budget(depth, max_distance),
                max(max_keys, 2**STRIDE_BITS),
            )
        )
        ready_pairs = pairs.filter("ready").drop("ready")
        frontier = pairs.filter("NOT ready").drop("ready")

        subtries = (
            _filter_paired_members(members, ready_pairs)
            .groupBy("node")
            .agg(collect_list("key").alias("keys"))
        )
        yield (
            ready_pairs.join(subtries.toDF("left", "left_keys"), "left")
            .repartition(num_partitions, "right")
            .join(subtries.toDF("right", "right_keys"), "right")
            .select(
                shiftrightunsigned("left", depth).alias("turn"),
                "left_keys",
                "right_keys",
            )
        )
        if frontier.isEmpty():
            return
        keys = _filter_paired_members(members, frontier)


def _expand_node_pairs(
    pairs: DataFrame, node_sizes: DataFrame, budget: int, max_keys: int
) -> DataFrame:
    """Expand ``pairs`` by one stride, prune those over ``budget``, and flag as ``ready`` those that fit in a task."""
    children = node_sizes.select(
        shiftrightunsigned("node", STRIDE_BITS), "node", "count"
    )
    return (
        pairs.toDF("left_parent", "right_parent")
        .join(children.toDF("left_parent", "left", "left_size"), "left_parent")
        .join(children.toDF("right_parent", "right", "right_size"), "right_parent")
        .filter("left_parent != right_parent OR left <= right")
        .filter(bit_count(col("left").bitwiseXOR(col("right"))) <= budget)
        .select(
            "left",
            "right",
            (greatest("left_size", "right_size") <= max_keys).alias("ready"),
        )
    )


def _filter_paired_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter ``members`` to the nodes that appear in ``pairs``."""
    nodes = pairs.select(explode(array("left", "right")).alias("node")).distinct()
    return join_lookup(members, nodes, "node", "left_semi")


def _build_spanning_forest(
    left_keys: np.ndarray, right_keys: np.ndarray, rotation: int, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Join two subtries, or self-join one, and return an edge from each non-root key to its component's root.

    The edges contain the original keys, with ``rotation`` undone.
    """
    keys = np.union1d(left_keys.view(np.uint64), right_keys.view(np.uint64))
    trie = build_trie(keys)
    # Two distinct subtries are the children of their common root. In a self-join, any two keys diverge at some node.
    left_children = (
        trie.first_child[:1]
        if len(keys) > len(left_keys)
        else trie.first_child[trie.open_bits > 0]
    )

    labels = np.arange(len(keys))
    edge_buffer = []
    num_buffered = 0
    for left, right in find_close_pairs(
        trie, left_children, left_children + 1, max_distance
    ):
        is_new = ~_found_in_earlier_rotation(
            keys[left] ^ keys[right], rotation, max_distance
        )
        edge_buffer.append((left[is_new], right[is_new]))
        num_buffered += is_new.sum()
        if num_buffered > len(keys):
            labels = merge_labels(labels, *np.hstack(edge_buffer))
            edge_buffer = []
            num_buffered = 0
    if edge_buffer:
        labels = merge_labels(labels, *np.hstack(edge_buffer))
    non_roots = np.flatnonzero(labels != np.arange(len(keys)))
    original_keys = _undo_rotation(keys, rotation).view(np.int64)
    return original_keys[non_roots], original_keys[labels[non_roots]]


def _found_in_earlier_rotation(
    xor_masks: np.ndarray, rotation: int, max_distance: int
) -> np.ndarray:
    """Return whether each close pair, given as the XOR of its keys, is within budget in an earlier rotation's trie."""
    found = np.zeros(len(xor_masks), bool)
    for offset in range(1, rotation + 1):
        earlier_masks = _undo_rotation(xor_masks, offset)
        within_budget = True
        for depth in range(BLOCK_BITS, 64, BLOCK_BITS):
            within_budget &= np.bitwise_count(
                earlier_masks >> (64 - depth)
            ) <= prefix_distance_budget(depth, max_distance)
        found |= within_budget
    return found


def _undo_rotation(keys: np.ndarray, num_blocks: int) -> np.ndarray:
    bits = num_blocks * BLOCK_BITS
    return keys >> bits | keys << (-bits % 64)


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> np.uint64(shift))
    return np.bitwise_count(values)
