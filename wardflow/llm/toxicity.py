"""Toxicity scoring based on the log-likelihood ratio between a toxic and a non-toxic language model."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    avg,
    coalesce,
    col,
    exp,
    lit,
    pmod,
    xxhash64,
)

from wardflow.llm.kneser_ney import (
    CLASSES,
    ORDER,
    ModelPair,
    fit_models,
    mean_log_ratios,
)
from wardflow.llm.label_model import logistic
from wardflow.llm.rows import sanitize_text
from wardflow.llm.sampling import (
    limit_distinct_texts,
    deduplicate_by_minhash,
    sample_by_hash,
)
from wardflow.operators.frames import union_all
from wardflow.operators.joins import join_lookup
from wardflow.session import run_concurrently, materialize

THRESHOLD = 0.3

MAX_ROWS_PER_CLASS = 4000
MAX_BYTES_PER_CLASS = 16 * 1024 * 1024

# Number of hash folds; one fold is held out to calibrate the score.
CALIBRATION_FOLDS = 3

# Scale of the asinh transform: per-token log ratios are roughly linear up to this magnitude and logarithmic beyond it,
# which dampens the extreme ratios of short texts.
RATIO_SCALE = 0.02

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the linear calibration that maps their log ratio to toxicity log odds."""

    models: ModelPair
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        order: int = ORDER,
        max_rows_per_class: int = MAX_ROWS_PER_CLASS,
        max_bytes_per_class: int = MAX_BYTES_PER_CLASS,
    ) -> "ToxicityModel":
        """Train on documents whose ``toxic`` label in ``labels_df`` is 0 or 1, ignoring other labels and null ids.

        To bound model size, each class is sampled down to at most ``max_rows_per_class`` distinct texts and
        ``max_bytes_per_class`` bytes. A text with both labels counts toward both classes. Scores are calibrated on
        texts held out from a separate pair of models, using the toxic rate of the labels as the prior. If the holdout
        lacks either class, every text containing words scores that rate, or 0 if there are no labels.
        """
        spark = docs_df.sparkSession
        valid_labels_df = labels_df.select(
            "doc_id", col("toxic").cast("int").alias("label")
        ).where(col("label").isin(*CLASSES))
        class_filters = [col("label") == label for label in CLASSES]
        sampled_df = union_all(
            sample_by_hash(
                valid_labels_df.where(is_class), "doc_id", max_rows_per_class
            )
            for is_class in class_filters
        )
        labeled_df = join_lookup(
            docs_df.select("doc_id", sanitize_text().alias("text")),
            sampled_df,
            "doc_id",
        )
        deduped_df = materialize(deduplicate_by_minhash(labeled_df.drop("doc_id")))
        examples_df = union_all(
            limit_distinct_texts(
                deduped_df.where(is_class), max_rows_per_class, max_bytes_per_class
            )
            for is_class in class_filters
        )

        is_holdout = pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0
        fit_tasks = [
            partial(fit_models, df, order)
            for df in (examples_df, examples_df.where(~is_holdout))
        ]
        models, calibration_models = run_concurrently(spark, fit_tasks)
        holdout = (
            examples_df.where(is_holdout)
            .select(_log_ratio(spark, calibration_models), "label")
            .toArrow()
            .drop_null()
        )
        toxic_rate = valid_labels_df.agg(avg("label")).first()[0] or 0.0
        return cls(
            models,
            *_fit_platt_scaling(
                *(column.to_numpy() for column in holdout.columns), toxic_rate
            )
        )

    def score(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 at or above ``threshold``, else 0).

        ``log_ratio`` is the toxic minus the non-toxic log-likelihood per token. Texts that are null or have no words
        get a null ratio and score 0. Long texts are not truncated. Duplicate rows and rows with a null id are
        preserved, other columns are dropped, and empty input produces empty output.
        """
        log_odds = self.slope * asinh(col("log_ratio") / RATIO_SCALE) + self.intercept
        return (
            docs_df.select(
                "doc_id",
                _log_ratio(docs_df.sparkSession, self.models).alias("log_ratio"),
            )
            .withColumn("score", coalesce(1 / (1 + exp(-log_odds)), lit(0.0)))
            .select(
                "doc_id",
                "score",
                (col("score") >= threshold).cast("int").alias("predicted"),
                "log_ratio",
            )
        )


def _log_ratio(spark: SparkSession, models: ModelPair) -> Column:
    broadcast_models = spark.sparkContext.broadcast(tuple(models))

    @arrow_udf("double")
    def log_ratio(texts: pa.Array) -> pa.Array:
        return pa.array(
            mean_log_ratios(ModelPair(*broadcast_models.value), texts), from_pandas=True
        )

    return log_ratio(sanitize_text())


def _fit_platt_scaling(
    ratios: np.ndarray, labels: np.ndarray, toxic_rate: float
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept. Smoothed targets keep both finite for separable classes."""
    with np.errstate(divide="ignore"):
        prior_log_odds = float(np.log(toxic_rate) - np.log1p(-toxic_rate))
    num_non_toxic, num_toxic = np.bincount(labels, minlength=2)
    if not (num_non_toxic and num_toxic):
        return 0.0, prior_log_odds

    design_matrix = np.column_stack(
        [np.arcsinh(ratios / RATIO_SCALE), np.ones(len(ratios))]
    )
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = logistic(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix
        step = np.linalg.lstsq(hessian, design_matrix.T @ (targets - probabilities))[0]
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(
        coefficients[1] + prior_log_odds - np.log(num_toxic / num_non_toxic)
    )
