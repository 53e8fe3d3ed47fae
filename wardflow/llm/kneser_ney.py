"""A pair of interpolated Kneser-Ney language models, one per class, with pooled counts for rare n-grams.

Each model discounts n-gram counts and redistributes the discounted mass of each context to the next lower order, which
uses continuation counts: the number of distinct tokens that precede an n-gram (Kneser and Ney, 1995).

Two independently estimated models would differ on every rare n-gram by chance, and that noise would outweigh the few
discriminative n-grams. An n-gram therefore gets class-specific counts only if its document frequency, or that of its
last token, differs significantly between the classes. All other n-grams back off to pooled counts.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, log, try_divide, when

from wardflow.llm import batches as arrays
from wardflow.operators.joins import join_lookup
from wardflow.session import scratch_table

CLASSES = (0, 1)

ORDER = 2
DISCOUNT = 0.75

# Likelihood-ratio (G-test) threshold for a significant difference between the classes, at about p = 0.0001.
MIN_G_STATISTIC = 15.0

# Words longer than this are split into a stem token and a suffix token, so inflected forms share the stem token.
STEM_LENGTH = 5

# The hash of the empty n-gram (the context of unigrams) and the beginning-of-sequence token.
_NOTHING, _BEFORE_TEXT = 0, 1

_COUNT_COLUMNS = [
    f"{metric}{label}" for metric in ("uses", "docs") for label in CLASSES
]
_NGRAM_COLUMNS = ["order", "gram", "context", "suffix", "last"]


class ModelPair(NamedTuple):
    """Count tables for both models, indexed by n-gram hash, with one column per class.

    The last row of each table is all zeros and is used for unseen hashes. ``kept`` is an n-gram's discounted count.
    For each context, ``total`` is the sum of its n-gram counts and ``passed_on`` is the backoff mass given to the lower
    order. The base distribution is uniform over ``vocabulary`` tokens plus one unknown token.
    """

    order: int
    vocabulary: int
    grams: pd.Index
    kept: np.ndarray
    contexts: pd.Index
    total: np.ndarray
    passed_on: np.ndarray


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of ``texts`` and the per-text offsets, ignoring case and punctuation."""
    data, offsets = arrays.texts_to_bytes(pc.utf8_lower(texts))
    to_spaces = bytes.maketrans(
        string.punctuation.encode(), b" " * len(string.punctuation)
    )
    words = arrays.split_words(
        arrays.bytes_to_texts(
            np.frombuffer(data.tobytes().translate(to_spaces), np.uint8), offsets
        )
    )

    stem_hashes = arrays.hash_strings(
        pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LENGTH)
    )
    suffix_hashes = ~arrays.hash_strings(
        pc.utf8_slice_codeunits(words.vocabulary, STEM_LENGTH)
    )
    has_suffix = (pc.utf8_length(words.vocabulary).to_numpy() > STEM_LENGTH)[
        words.codes
    ]
    token_offsets = arrays.lengths_to_offsets(has_suffix + 1)
    tokens = np.empty(token_offsets[-1], np.uint64)
    tokens[token_offsets[1:] - 1] = suffix_hashes[words.codes]
    tokens[token_offsets[:-1]] = stem_hashes[words.codes]
    return tokens, token_offsets[words.offsets]


def token_probabilities(
    models: ModelPair, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the conditional probability of each token given its context, with one column per class."""
    probs = np.full((len(tokens), len(CLASSES)), 1 / (models.vocabulary + 1))
    for ngrams, contexts in _iter_ngram_hashes(tokens, offsets, models.order):
        ngram_idx = models.grams.get_indexer(ngrams)
        context_idx = models.contexts.get_indexer(contexts)
        discounted = models.kept.take(ngram_idx, axis=0)
        total = models.total.take(context_idx, axis=0)
        backoff_mass = models.passed_on.take(context_idx, axis=0)
        # If a context was seen in only one class, the other backs off to the pooled counts, which equal that class's.
        single_class_idx = np.flatnonzero((total[:, 0] > 0) != (total[:, 1] > 0))
        for counts in (discounted, total, backoff_mass):
            counts[single_class_idx] = counts[single_class_idx].sum(
                axis=1, keepdims=True
            )
        np.divide(discounted + backoff_mass * probs, total, out=probs, where=total > 0)
    return probs


def mean_log_ratios(models: ModelPair, texts: pa.Array) -> np.ndarray:
    """Return each text's mean per-token log-likelihood ratio of class 1 to class 0, or NaN if it has no tokens."""
    ratios = []
    for text_slice in arrays.iter_text_slices(texts):
        tokens, offsets = tokenize(texts[text_slice])
        probs0, probs1 = token_probabilities(models, tokens, offsets).T
        ratios.append(
            np.where(
                np.diff(offsets) > 0,
                arrays.segment_means(np.log(probs1 / probs0), offsets),
                np.nan,
            )
        )
    return np.concatenate(ratios)


def fit_models(
    examples: DataFrame, order: int = ORDER, min_evidence: float = MIN_G_STATISTIC
) -> ModelPair:
    """Fit both models to a DataFrame with ``text`` and ``label`` columns.

    The models are collected to the driver and take up to a few bytes per byte of text, so the caller must limit the
    size of ``examples``.
    """
    ngrams = scratch_table(_count_ngrams(examples, order))
    doc_counts = dict.fromkeys(CLASSES, 0) | dict(
        examples.groupBy("label").count().collect()
    )
    unigrams = ngrams.where("order = 1")
    vocab_size, *n_tokens = (
        unigrams.agg(F.count("*"), *(F.sum(f"uses{label}") for label in CLASSES))
        .fillna(0)
        .first()
    )

    is_significant = _g_statistic(doc_counts) >= min_evidence
    significant_tokens = unigrams.where(is_significant).select(
        "last", lit(True).alias("ends_telling")
    )
    flagged_ngrams = join_lookup(
        _with_continuation_counts(ngrams, order), significant_tokens, "last", "left"
    )
    is_class_specific = is_significant | isnotnull("ends_telling")

    columns = {}
    for label in CLASSES:
        # Scale class-specific counts to the total token count so they are comparable with the pooled counts.
        count = when(is_class_specific, col(f"count{label}")).otherwise(col("shared"))
        scale = when(
            is_class_specific, sum(n_tokens) / max(n_tokens[label], 1)
        ).otherwise(1.0)
        # Singletons give their entire count to the backoff mass, so they can be pruned from the model.
        discounted = when(count > 1, count - DISCOUNT).otherwise(0.0)
        columns |= {f"kept{label}": discounted * scale, f"total{label}": count * scale}
    counts = flagged_ngrams.withColumns(columns)

    ngram_table = (
        counts.where("kept0 > 0 OR kept1 > 0")
        .select("gram", "kept0", "kept1")
        .toArrow()
    )
    aggs = [F.sum(f"total{label}").alias(f"total{label}") for label in CLASSES]
    aggs += [
        F.sum(col(f"total{label}") - col(f"kept{label}")).alias(f"passed_on{label}")
        for label in CLASSES
    ]
    context_table = counts.groupBy("context").agg(*aggs).toArrow()
    return ModelPair(
        order,
        vocab_size,
        pd.Index(ngram_table["gram"].to_numpy()),
        _stack_class_columns(ngram_table, "kept"),
        pd.Index(context_table["context"].to_numpy()),
        _stack_class_columns(context_table, "total"),
        _stack_class_columns(context_table, "passed_on"),
    )


def _iter_ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of the n-gram ending at each token and of its context, for each n from 1 to ``order``."""
    contexts = np.full(len(tokens), _NOTHING, np.int64)
    for _ in range(order):
        ngrams = arrays.combine_hashes(contexts, tokens).view(np.int64)
        yield ngrams, contexts
        start_context = arrays.combine_hashes(
            contexts[:1], np.array(_BEFORE_TEXT)
        ).view(np.int64)
        contexts = arrays.lag_within_segments(ngrams, offsets, start_context)


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``uses``) and document frequency (``docs``) per class of each n-gram up to ``order``.

    Each row also holds the hashes of the n-gram's context, suffix and last token.
    """

    def count_slice(texts: pa.Array, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        tokens, offsets = tokenize(texts)
        text_ids = arrays.offsets_to_segment_ids(offsets)
        token_labels = labels[text_ids]
        ngrams_by_order = [np.full(len(tokens), _NOTHING)]
        for n, (ngrams, contexts) in enumerate(
            _iter_ngram_hashes(tokens, offsets, order), start=1
        ):
            codes, uniques = pd.factorize(ngrams)
            unique_idx = np.empty(len(uniques), np.intp)
            unique_idx[codes] = np.arange(len(codes))
            is_first_in_text = ~pd.Index(text_ids << 32 | codes).duplicated()
            suffixes = ngrams_by_order[-1]
            ngrams_by_order.append(ngrams)
            keys = [
                np.full(len(uniques), n),
                uniques,
                *(hashes[unique_idx] for hashes in (contexts, suffixes)),
            ]
            counts = [
                np.bincount(
                    codes[mask & (token_labels == label)], minlength=len(uniques)
                )
                for mask in (True, is_first_in_text)
                for label in CLASSES
            ]
            yield pa.record_batch(
                [*keys, ngrams_by_order[1][unique_idx], *counts],
                names=[*_NGRAM_COLUMNS, *_COUNT_COLUMNS],
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in arrays.iter_text_slices(batch["text"]):
                yield from count_slice(
                    batch["text"][text_slice], batch["label"][text_slice].to_numpy()
                )

    partial_counts = examples.mapInArrow(
        count_partition,
        ", ".join(f"{name} bigint" for name in [*_NGRAM_COLUMNS, *_COUNT_COLUMNS]),
    )
    return partial_counts.groupBy(*_NGRAM_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _with_continuation_counts(ngrams: DataFrame, order: int) -> DataFrame:
    """Add a ``count`` column per class and a pooled ``shared`` count.

    These are raw counts at the highest order and continuation counts (distinct preceding tokens) at lower orders.
    """
    highest_order = ngrams.where(col("order") == order).selectExpr(
        "*", "uses0 AS count0", "uses1 AS count1", "uses0 + uses1 AS shared"
    )
    continuation_counts = (
        ngrams.where("order > 1")
        .groupBy(col("suffix").alias("gram"))
        .agg(
            *(
                count_if(col(f"uses{label}") > 0).alias(f"count{label}")
                for label in CLASSES
            ),
            F.count("*").alias("shared"),
        )
    )
    return highest_order.unionByName(
        ngrams.where(col("order") < order).join(continuation_counts, "gram")
    )


def _g_statistic(doc_counts: dict[int, int]) -> Column:
    """Compute the G statistic of an n-gram's per-class document frequencies against the overall class distribution."""
    statistic = lit(0.0)
    for label in CLASSES:
        observed = col(f"docs{label}")
        expected = (col("docs0") + col("docs1")) * (
            doc_counts[label] / max(sum(doc_counts.values()), 1)
        )
        statistic += when(
            observed > 0, 2 * observed * log(try_divide(observed, expected))
        ).otherwise(0.0)
    return statistic


def _stack_class_columns(table: pa.Table, prefix: str) -> np.ndarray:
    columns = [np.append(table[f"{prefix}{label}"].to_numpy(), 0) for label in CLASSES]
    return np.column_stack(columns).astype(np.float32)
