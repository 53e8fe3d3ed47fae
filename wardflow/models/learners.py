"""Learners built on Spark ML. Each ``fit_*`` function returns a ``PipelineModel`` to apply with :func:`with_score`.

Trees and forests are trained as regressors on the 0/1 label. The variance of a binary label is half its Gini impurity,
so the splits match those of a Gini tree and each leaf predicts its weighted positive rate. Spark's classification trees
would merge sibling leaves that predict the same class, making the scores coarser.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rint, unwrap_udt

from wardflow.errors import DataQualityError
from wardflow.models.newton import fit_newton
from wardflow.models.sparse_tree import grow_tree
from wardflow.models.tree_nodes import apply_forest, is_forest
from wardflow.models.vectors import BLOCK_SCHEMA, pack_block
from wardflow.operators.splitting import SEED, ClassCounts, stratified_sample
from wardflow.schema import ROW_ID
from wardflow.session import run_concurrently, materialize, new_temp_path

HAS_LABEL = "label IN (0, 1)"

LOGISTIC_ITERATIONS = 5000
TREE_DEPTH = 5
FOREST_TREES = 200

# Maximum tree depth that Spark supports, used in place of "unlimited".
DEEPEST = 30

# Maximum training rows for a forest. Its unpruned trees total about 13 nodes per row, all held on one machine.
FOREST_TRAIN_ROWS = 200_000

# Number of trees per sub-forest. Each sub-forest is trained with its own seed.
GROVE_TREES = 25

# Maximum rows x features for training a single tree with Spark ML, which uses four bytes per cell.
MAX_DENSE_CELLS = 2**28

# Above this row count, vectors are shuffled and materialized only for learners that sample from them.
MAX_ARRANGED_ROWS = 250_000

# Feature limit for Newton's method, which needs eight bytes per feature pair in every task.
MAX_NEWTON_FEATURES = 4096

# Number of candidate split thresholds per feature.
BINS = 64

# Learners hold a dense vector in every task, so the feature count is capped. This session config overrides the cap.
MAX_FEATURES_SETTING = "spark.wardflow.maxFeatures"
MAX_FEATURES = 1_000_000

# Each training pass shuffles its statistics once per partition, so prefer a few large partitions.
FEW_PARTITIONS = 32
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_BYTES = 256 * 1024 * 1024

# Estimated size of a row with a sparse vector.
ROW_BYTES = 1024

MAX_PARALLEL_FITS = 16

# Weights are quantized to multiples of 1 / _WEIGHT_GRID so that sums, and ties between splits, are exact in any order.
_WEIGHT_GRID = 2**20


class Classifier(Protocol):
    """A fitted model that adds a ``score`` or ``probability`` column to a DataFrame with ``features``."""

    def transform(self, vectors_df: DataFrame, /) -> DataFrame: ...

    def save(self, path: str) -> None: ...


@dataclass(frozen=True)
class TrainingSet:
    """Rows of ``label`` and ``features``, partitioned for the hundreds of passes that training requires.

    ``parallel_fits`` is the number of concurrent fits needed to saturate the cluster. Each fit caches its own copy of
    the rows, and one is enough on large data. ``packer`` is a fast path for building :meth:`blocks` from rows that have
    not been repartitioned by :meth:`arranged`.
    """

    rows: DataFrame
    width: int
    classes: ClassCounts
    partitions: int
    parallel_fits: int
    is_arranged: bool = False
    packer: Callable[[], DataFrame] | None = None

    @classmethod
    def prepare(
        cls,
        vectors_df: DataFrame,
        width: int,
        packer: Callable[[], DataFrame] | None = None,
    ) -> "TrainingSet":
        """Validate ``vectors_df`` and count its labels.

        Small datasets are materialized immediately with :meth:`arranged`; large ones are left to the learner.
        """
        spark = vectors_df.sparkSession
        if width > int(spark.conf.get(MAX_FEATURES_SETTING, str(MAX_FEATURES))):
            raise DataQualityError(
                f"{width} features are too many; group free text or raise {MAX_FEATURES_SETTING}"
            )
        class_counts = ClassCounts.of(vectors_df)
        if not class_counts.rows:
            raise DataQualityError("There are no labelled rows to train on")
        min_partitions = math.ceil(
            class_counts.rows * (4 * width + ROW_BYTES) / MAX_PARTITION_BYTES
        )
        num_partitions = max(
            min(class_counts.rows // MIN_PARTITION_ROWS, FEW_PARTITIONS), min_partitions
        )
        parallel_fits = min(
            math.ceil(1.5 * spark.sparkContext.defaultParallelism / num_partitions),
            MAX_PARALLEL_FITS,
        )
        training = cls(
            vectors_df.filter(HAS_LABEL),
            width,
            class_counts,
            num_partitions,
            parallel_fits,
            packer=packer,
        )
        return (
            training.arranged() if class_counts.rows <= MAX_ARRANGED_ROWS else training
        )

    def arranged(self) -> "TrainingSet":
        """Repartition, sort and materialize by row id so that seeded sampling is reproducible on any cluster."""
        if self.is_arranged:
            return self
        partitioned_df = self.rows.repartition(
            self.partitions, ROW_ID
        ).sortWithinPartitions(ROW_ID)
        return replace(
            self, rows=materialize(partitioned_df), is_arranged=True, packer=None
        )

    def blocks(self) -> DataFrame:
        """Materialize all rows as packed blocks, for learners that only compute sums and so need no shuffle."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (pack_block(*batch.columns) for batch in filter(len, batches))

        if self.packer:
            return materialize(self.packer())
        vectors_df = self.rows.select(unwrap_udt("features").alias("features"), "label")
        return materialize(vectors_df.mapInArrow(pack_batches, BLOCK_SCHEMA))

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def sparse_rows(self) -> DataFrame:
        """The rows coalesced into fewer partitions, for learners that never densify the vectors."""
        return self.rows.coalesce(
            max(
                FEW_PARTITIONS,
                math.ceil(self.classes.rows * ROW_BYTES / MAX_PARTITION_BYTES),
            )
        )

    def share_among(self, num_fits: int) -> "TrainingSet":
        """Return a copy with ``parallel_fits`` divided among ``num_fits`` concurrent fits."""
        return replace(self, parallel_fits=max(1, self.parallel_fits // num_fits))

    def at_most(self, max_rows: int) -> "TrainingSet":
        """Return this training set if it has at most ``max_rows`` rows, otherwise a stratified sample."""
        if self.classes.rows <= max_rows:
            return self
        return self.prepare(stratified_sample(self.rows, max_rows), self.width)

    def balanced(self) -> DataFrame:
        return self.rows.withColumn(
            "weight", rint(self.classes.balanced_weight() * _WEIGHT_GRID) / _WEIGHT_GRID
        )


def with_score(model: Classifier, vectors_df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of label 1."""
    is_forest_model = isinstance(model, PipelineModel) and is_forest(model.stages[0])
    scored_df = (
        apply_forest(model, vectors_df)
        if is_forest_model
        else model.transform(vectors_df)
    )
    score = (
        vector_to_array(scored_df["probability"])[1]
        if "probability" in scored_df.columns
        else scored_df["score"]
    )
    return scored_df.select(*vectors_df.drop("features").columns, score.alias("score"))


def fit_majority(training: TrainingSet) -> PipelineModel:
    """Fit a majority-class baseline that scores every row 1 if positives outnumber negatives, otherwise 0."""
    return PipelineModel(
        [
            _make_score_stage(
                str(int(training.classes.positives > training.classes.negatives))
            )
        ]
    )


def fit_logistic(
    training: TrainingSet, max_iter: int = LOGISTIC_ITERATIONS
) -> PipelineModel:
    """Fit an L2-regularized logistic regression on unscaled features and unweighted rows.

    The objective is the summed log loss plus half the sum of squared coefficients. Large datasets use Newton's method
    unless they have only one class or too many features.
    """
    class_ratio = training.classes.ratio
    if (
        class_ratio
        and training.classes.rows > MAX_ARRANGED_ROWS
        and training.width <= MAX_NEWTON_FEATURES
    ):
        return PipelineModel(
            [
                fit_newton(
                    training.blocks(), training.width, -math.log(class_ratio), max_iter
                )
            ]
        )
    estimator = LogisticRegression(
        regParam=1 / training.classes.rows, standardization=False, maxIter=max_iter
    )

    # Save and reload to drop the training summary, which would be serialized with the session into every scoring task.
    path = new_temp_path(training.spark, "logistic")
    estimator.fit(training.arranged().sparse_rows).save(path)
    return PipelineModel([LogisticRegressionModel.load(path)])


def fit_tree(training: TrainingSet, max_depth: int = TREE_DEPTH) -> PipelineModel:
    """Fit a class-balanced decision tree.

    Candidate split thresholds come from all rows on large datasets, and from Spark's sample otherwise.
    """
    if training.classes.rows * training.width <= MAX_DENSE_CELLS:
        estimator = DecisionTreeRegressor(
            maxDepth=max_depth, maxBins=BINS, weightCol="weight", seed=SEED
        )
        tree = estimator.fit(training.arranged().balanced())
    else:
        class_counts = [training.classes.negatives, training.classes.positives]
        class_weights = [
            round(sum(class_counts) / 2 / max(count, 1) * _WEIGHT_GRID) / _WEIGHT_GRID
            for count in class_counts
        ]
        tree = grow_tree(
            training.blocks(),
            training.width,
            class_counts,
            class_weights,
            max_depth,
            BINS,
        )
    return PipelineModel([tree.setPredictionCol("share"), _make_score_stage("share")])


def fit_forest(
    training: TrainingSet,
    trees: int = FOREST_TREES,
    max_depth: int = DEEPEST,
    max_train_rows: int = FOREST_TRAIN_ROWS,
) -> PipelineModel:
    """Fit a class-balanced random forest using bootstrap samples and sqrt(number of features) candidates per split.

    Tree size grows with the training data, so datasets above ``max_train_rows`` are reduced to a stratified sample.
    Sub-forests are trained concurrently when a single fit cannot saturate the cluster.
    """
    training = training.at_most(max_train_rows).arranged()
    weighted_df = training.balanced()
    subforest_sizes = [
        min(GROVE_TREES, trees - start) for start in range(0, trees, GROVE_TREES)
    ]
    estimators = [
        RandomForestRegressor(
            numTrees=size,
            maxDepth=max_depth,
            maxBins=BINS,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            weightCol="weight",
            predictionCol=f"grove_{index}",
            seed=SEED + index * training.partitions,
        )
        for index, size in enumerate(subforest_sizes)
    ]
    subforests = run_concurrently(
        training.spark,
        [partial(estimator.fit, weighted_df) for estimator in estimators],
        training.parallel_fits,
    )
    weighted_sum_sql = " + ".join(
        f"{size} * grove_{index}" for index, size in enumerate(subforest_sizes)
    )
    return PipelineModel(
        [*subforests, _make_score_stage(f"({weighted_sum_sql}) / {trees}")]
    )


def _make_score_stage(expression: str) -> SQLTransformer:
    """Build the final pipeline stage, clamping the score to [0, 1] because weighted sums carry rounding errors."""
    return SQLTransformer(
        statement=f"SELECT *, greatest(0D, least(1D, {expression})) AS score FROM __THIS__"
    )
