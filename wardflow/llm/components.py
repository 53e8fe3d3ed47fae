"""Distributed connected components for graphs of any size with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnotnull, least

from wardflow.operators.joins import join_lookup
from wardflow.session import materialize

# Number of edges a task buffers before contracting them.
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges from ``node`` to ``other``.

    Roots have no output row. Each iteration co-locates the edges of a node, contracts each task's edges into stars
    centred on their smallest nodes, and applies pointer jumping to redirect each edge to its root's own root. Path
    lengths at least halve, and the edge count never grows. Edges are partitioned by their larger endpoint, so the root
    of a huge component causes no skew. Every iteration is materialised in the shared scratch directory.
    """
    edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize(
            partitioned.mapInArrow(_contract_to_stars, "node bigint, root bigint")
        )
        parents = materialize(
            stars.groupBy("node").agg(
                F.min("root").alias("root"), F.max("root").alias("last_root")
            )
        )
        jumps = join_lookup(
            stars,
            parents.selectExpr("node AS root", "root AS next_root"),
            "root",
            "left",
        )
        multi_root_nodes = parents.filter("root != last_root").select("node")
        if not multi_root_nodes.union(
            jumps.filter(isnotnull("next_root")).select("node")
        ).count():
            return parents.select("node", "root")
        edges = jumps.select("node", coalesce("next_root", "root").alias("root"))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``labels`` updated for the edges ``left`` to ``right``. A label is the smallest index in its component."""
    labels = labels.copy()
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _rebatch_edges(batches):
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        roots = nodes[merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _rebatch_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= MAX_EDGES_IN_MEMORY:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
