"""Node extraction and vectorised batch inference for fitted Spark ML tree models.

Spark ML deserialises the whole forest in every task and evaluates all trees row by row, searching the sparse vector at
every node. Here the nodes are broadcast once as arrays, and each tree is evaluated on a whole batch of rows at a time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, unwrap_udt

from wardflow.models.vectors import Entries
from wardflow.operators.frames import union_all
from wardflow.session import run_concurrently, new_temp_path

# Maximum size of an inference batch, in cells of its dense feature matrix.
MAX_BATCH_CELLS = 2**25


class FlatTrees(NamedTuple):
    """The trees of one pipeline stage, flattened into arrays.

    ``positions`` and ``thresholds`` are the distinct feature indices and split thresholds. Each tree is a tuple of
    per-node arrays (index into ``positions``, index into ``thresholds``, both children, leaf index and prediction),
    followed by the tree's depth. A leaf's children point to the leaf itself.
    """

    positions: np.ndarray
    thresholds: np.ndarray
    trees: list[tuple]

    def walk(self, vectors: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse each tree and yield the leaf index and the prediction for every row."""
        entries = Entries.of(vectors)
        num_rows = len(vectors)
        bins = np.full(
            (len(self.positions), num_rows),
            np.searchsorted(self.thresholds, 0),
            self.trees[0][1].dtype,
        )
        feature_ids = np.full(
            max(self.positions[-1], entries.positions.max(initial=0)) + 2, -1
        )
        feature_ids[self.positions] = np.arange(len(self.positions))
        feature_ids = feature_ids.take(entries.positions)
        used = feature_ids >= 0
        bins[feature_ids[used], entries.rows[used]] = np.searchsorted(
            self.thresholds, entries.values[used]
        )

        rows = np.arange(num_rows)
        for features, split_bins, children, leaf_ids, values, depth in self.trees:
            offsets = features * np.intp(num_rows)
            children = children.astype(np.intp)
            node = np.zeros(num_rows, np.intp)
            for _ in range(depth):
                goes_right = bins.take(offsets.take(node) + rows) > split_bins.take(
                    node
                )
                node = children.take(node + node + goes_right)
            yield leaf_ids.take(node), values.take(node)

    def batches(self, vectors: pa.StructArray) -> Iterator[pa.StructArray]:
        batch_size = max(1, MAX_BATCH_CELLS // len(self.positions))
        return (
            vectors[start : start + batch_size]
            for start in range(0, max(len(vectors), 1), batch_size)
        )


def is_forest(stage: Model) -> bool:
    return stage.hasParam("numTrees")


def get_tree_stages(model: PipelineModel) -> list[Model]:
    return [stage for stage in model.stages if stage.hasParam("leafCol")]


def build_node_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per node. Trees are numbered from 0 across all stages, and node ids are in pre-order."""
    readers, first_tree = [], 0
    for stage in get_tree_stages(model):
        readers.append(partial(_read_saved_nodes, spark, stage, first_tree))
        first_tree += stage.getNumTrees if is_forest(stage) else 1
    return union_all(run_concurrently(spark, readers))


def apply_forest(forest: PipelineModel, df: DataFrame) -> DataFrame:
    """Add each sub-forest's mean prediction and apply the final stage. Equivalent to ``forest.transform``."""
    *subforests, voting_stage = forest.stages
    broadcast = _broadcast_stages(df.sparkSession, forest)

    @arrow_udf("array<double>")
    def predict_means(features: pa.Array) -> pa.Array:
        def predict_mean(subforest: FlatTrees) -> np.ndarray:
            sums = [
                sum(values for _, values in subforest.walk(batch))
                for batch in subforest.batches(features)
            ]
            return np.concatenate(sums) / len(subforest.trees)

        return _lists(
            np.column_stack(
                [
                    predict_mean(subforest)
                    for subforest in map(FlatTrees._make, broadcast.value)
                ]
            )
        )

    means = {
        subforest.getPredictionCol(): col("_means")[i]
        for i, subforest in enumerate(subforests)
    }
    predictions = (
        df.withColumn("_means", predict_means(unwrap_udt("features")))
        .withColumns(means)
        .drop("_means")
    )
    return voting_stage.transform(predictions)


def predict_leaf_indices(spark: SparkSession, model: PipelineModel) -> Column:
    """Return the leaf index of a row's ``features`` in each tree. Leaves are numbered from 0, left to right."""
    broadcast = _broadcast_stages(spark, model)

    @arrow_udf("array<int>")
    def leaves(features: pa.Array) -> pa.Array:
        def get_leaf_ids(stage: FlatTrees) -> np.ndarray:
            return np.hstack(
                [
                    [leaf for leaf, _ in stage.walk(batch)]
                    for batch in stage.batches(features)
                ]
            )

        return _lists(
            np.vstack(
                [get_leaf_ids(stage) for stage in map(FlatTrees._make, broadcast.value)]
            ).T
        )

    return leaves(unwrap_udt("features"))


def save_stage(spark: SparkSession, stage: Model) -> str:
    """Save a stage to a temporary path and return the path. PySpark only exposes tree nodes in the saved model."""
    path = new_temp_path(spark, "trees")
    stage.save(path)
    return path


def _broadcast_stages(spark: SparkSession, model: PipelineModel) -> Broadcast:
    stages = run_concurrently(
        spark,
        [partial(_flatten_trees, spark, stage) for stage in get_tree_stages(model)],
    )
    return spark.sparkContext.broadcast([tuple(stage) for stage in stages])


def _flatten_trees(spark: SparkSession, stage: Model) -> FlatTrees:
    nodes = _read_saved_nodes(spark, stage, 0).drop("rows").fillna(0).toArrow()
    tree_ids, node_ids, left, right, value, position, threshold = map(
        np.asarray, nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    positions, features = np.unique(position, return_inverse=True)
    thresholds, split_bins = np.unique(threshold, return_inverse=True)
    features, split_bins = features.astype(np.int32), split_bins.astype(
        np.min_scalar_type(len(thresholds))
    )
    children = np.where(left < 0, node_ids, [left, right]).T.copy()

    def flatten_tree(span: slice) -> tuple:
        level, depth = np.array([0]), 0
        while (level := children[span][level[left[span][level] >= 0]].ravel()).size:
            depth += 1
        leaf_ids = np.cumsum(left[span] < 0, dtype=np.int32) - 1
        return (
            features[span],
            split_bins[span],
            children[span].ravel(),
            leaf_ids,
            value[span],
            depth,
        )

    offsets = [*np.flatnonzero(node_ids == 0), len(tree_ids)]
    return FlatTrees(
        positions,
        thresholds,
        [flatten_tree(slice(*bounds)) for bounds in pairwise(offsets)],
    )


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _read_saved_nodes(spark: SparkSession, stage: Model, first_tree: int) -> DataFrame:
    saved_df = spark.read.parquet(f"{save_stage(spark, stage)}/data")
    nodes = saved_df.selectExpr(
        ["treeID", "nodeData.*"]
        if "treeID" in saved_df.columns
        else ["0 AS treeID", "*"]
    )
    return nodes.select(
        (col("treeID") + first_tree).alias("tree"),
        "id",
        col("leftChild").alias("left"),
        col("rightChild").alias("right"),
        col("rawCount").alias("rows"),
        col("prediction").alias("value"),
        col("split.featureIndex").alias("position"),
        get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
    )
