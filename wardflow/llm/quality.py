"""Weakly supervised document quality scoring, without manually labeled data.

Overlapping heuristic labeling functions vote on every document in the corpus. Expectation-maximization over the vote
pattern counts estimates the accuracy of each function, which converts a document's votes into a posterior label. These
soft labels train a logistic regression on hashed features, and only that model is used for scoring. It generalizes to
texts on which the labeling functions abstain or disagree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from wardflow.llm.batches import offsets_to_segment_ids, segment_means, iter_text_slices
from wardflow.llm.label_model import ABSTAIN, LabelModel, logistic
from wardflow.llm.quality_signals import (
    FEATURES_PER_WORD,
    LABELING_FUNCTIONS,
    LabelingFunction,
    hash_features,
    read,
    votes,
)
from wardflow.llm.rows import sanitize_text
from wardflow.llm.sampling import limit_distinct_texts, sample_by_hash

MIN_SCORE = 0.7

MAX_TRAIN_ROWS = 10_000
MAX_TRAIN_BYTES = 64 * 1024 * 1024
HASH_BITS = 17
REGULARIZATION = 1e-5
GRADIENT_STEPS = 400

# The scorer averages models trained in parallel on sample partitions of about this size.
ROWS_PER_PARTITION = 1250

# Clip posteriors this far from 0 and 1, since the labeling functions are less independent than the label model assumes.
LABEL_SMOOTHING = 0.005

# Fixed intercept: texts are presumed good, so those too short or unusual to classify are kept.
PRIOR_LOG_ODDS = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A label model of labeling function accuracies, and the linear scorer trained on its posterior labels."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        max_train_rows: int = MAX_TRAIN_ROWS,
        max_train_bytes: int = MAX_TRAIN_BYTES,
        hash_bits: int = HASH_BITS,
    ) -> "QualityModel":
        """Fit the label model on all of ``docs``, and train the scorer on a sample of their distinct texts.

        The sample is limited to ``max_train_rows`` texts and ``max_train_bytes`` bytes. If it is empty, the scorer
        keeps every text that has at least one word.
        """
        texts_df = docs.select(sanitize_text().alias("text"))
        label_model = LabelModel.fit(
            *_count_vote_patterns(texts_df, labeling_functions)
        )
        sample_df = limit_distinct_texts(
            sample_by_hash(texts_df, "text", max_train_rows),
            max_train_rows,
            max_train_bytes,
        )
        num_rows = sample_df.count()
        if not num_rows:
            return cls(label_model, np.zeros(1 << hash_bits))

        def train_partition(partition: pa.Table) -> pa.Table:
            weights = _train(
                partition["text"].sort().combine_chunks(),
                labeling_functions,
                label_model,
                hash_bits,
            )
            return pa.table(
                {
                    "bucket": np.flatnonzero(weights),
                    "weight": weights[weights != 0] * len(partition) / num_rows,
                }
            )

        num_partitions = math.ceil(num_rows / ROWS_PER_PARTITION)
        keyed_df = sample_df.withColumn(
            "part", pmod(xxhash64("text"), num_partitions).cast("int")
        )
        grouped = keyed_df.repartitionById(num_partitions, "part").groupBy("part")
        mean_weights = (
            grouped.applyInArrow(train_partition, "bucket bigint, weight double")
            .groupBy("bucket")
            .sum("weight")
            .toArrow()
        )
        weights = np.zeros(1 << hash_bits)
        weights[mean_weights.column(0).to_numpy()] = mean_weights.column(1).to_numpy()
        return cls(label_model, weights)

    def score(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return each row's ``doc_id``, its ``score`` from 0 to 1, and ``kept`` (``score >= min_score``).

        Null, empty and blank texts score 0, and long texts are not truncated. Identical texts get identical scores.
        Duplicate rows and rows with a null id are preserved, other columns are dropped, and empty input gives empty
        output.
        """
        scored_df = docs.select(
            "doc_id", self._scorer(docs.sparkSession).alias("score")
        )
        return scored_df.withColumn("kept", col("score") >= min_score)

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`score` marks as ``kept``."""
        return docs.filter(self._scorer(docs.sparkSession) >= min_score)

    def _scorer(self, spark: SparkSession) -> Column:
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        _score(texts[chunk], broadcast_weights.value)
                        for chunk in iter_text_slices(texts)
                    ]
                )
            )

        return score_quality(sanitize_text())


def _count_vote_patterns(
    texts_df: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns, at most ``3 ** len(labeling_functions)``, and the number of texts with each."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                patterns, counts = np.unique(
                    votes(read(batch["text"][chunk]), labeling_functions),
                    axis=0,
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "votes": [pattern.tobytes() for pattern in patterns],
                        "texts": counts,
                    }
                )

    totals = sorted(
        texts_df.mapInArrow(count_patterns, "votes binary, texts bigint")
        .groupBy("votes")
        .sum("texts")
        .collect()
    )
    patterns = np.frombuffer(
        b"".join(pattern for pattern, _ in totals), np.int8
    ).reshape(-1, len(labeling_functions))
    return patterns, np.array([total for _, total in totals], float)


def _train(
    texts: pa.Array,
    labeling_functions: Sequence[LabelingFunction],
    label_model: LabelModel,
    hash_bits: int,
) -> np.ndarray:
    """Return the weights that minimize the log loss against the posterior labels of ``texts``.

    Texts on which every labeling function abstains are unlabeled and do not contribute to the loss. Uses accelerated
    gradient descent; feature counts are normalized by each text's word count, which bounds the curvature.
    """
    vote_matrix = []
    flat_indices = []
    feature_values = []
    for chunk in iter_text_slices(texts):
        analysis = read(texts[chunk])
        segment_ids = offsets_to_segment_ids(analysis.words.offsets)[:, None]
        chunk_indices, counts = np.unique(
            segment_ids << hash_bits | hash_features(analysis, hash_bits),
            return_counts=True,
        )
        vote_matrix.append(votes(analysis, labeling_functions))
        flat_indices.append(chunk_indices + (chunk.start << hash_bits))
        feature_values.append(
            counts / np.diff(analysis.words.offsets)[chunk_indices >> hash_bits]
        )
    vote_matrix = np.concatenate(vote_matrix)
    feature_values = np.concatenate(feature_values)
    targets = np.clip(
        label_model.posterior(vote_matrix), LABEL_SMOOTHING, 1 - LABEL_SMOOTHING
    )
    is_labeled = (vote_matrix != ABSTAIN).any(axis=1)
    rows, buckets = np.divmod(np.concatenate(flat_indices), 1 << hash_bits)

    weights = lookahead = np.zeros(1 << hash_bits)
    step_size = 4 / FEATURES_PER_WORD
    for step in range(GRADIENT_STEPS):
        log_odds = PRIOR_LOG_ODDS + np.bincount(
            rows, lookahead[buckets] * feature_values, len(targets)
        )
        errors = (logistic(log_odds) - targets) * is_labeled
        gradient = (
            np.bincount(buckets, errors[rows] * feature_values, len(lookahead))
            / len(targets)
            + REGULARIZATION * lookahead
        )
        prev_weights = weights
        weights = lookahead - step_size * gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    analysis = read(texts)
    offsets = analysis.words.offsets
    word_scores = weights[hash_features(analysis, len(weights).bit_length() - 1)].sum(
        axis=1
    )
    return np.where(
        np.diff(offsets) > 0,
        logistic(PRIOR_LOG_ODDS + segment_means(word_scores, offsets)),
        0.0,
    )
