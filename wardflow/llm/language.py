"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull

from wardflow.errors import DataQualityError
from wardflow.llm.batches import lengths_to_offsets, segment_sums, iter_text_slices
from wardflow.llm.rows import sanitize_text

UNDETERMINED = "und"

LONGEST_NGRAM = 4
HASH_BITS = 18
SMOOTHING = 0.1

# Maximum number of entries in the broadcast log-probability matrix: 256 MB, or 256 languages at 18 hash bits.
MAX_MATRIX_CELLS = 2**26

# Number of characters processed per block, which bounds the n-grams held in memory.
BLOCK = 2**16

# The rolling hash multiplier, and the Fibonacci hashing constant (2**32 / golden ratio) that maps hashes to buckets.
_ROLL = np.uint32(16_777_619)
_SPREAD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes classifier with log priors per language and log probabilities per language and n-gram bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, hash_bits: int = HASH_BITS, smoothing: float = SMOOTHING
    ) -> "LanguageModel":
        """Fit to the n-gram counts of ``text`` in rows with a non-null ``lang``. Duplicate rows are each counted."""
        examples = docs.filter(isnotnull("lang")).select(
            col("lang").cast("string"), sanitize_text().alias("text")
        )
        max_languages = MAX_MATRIX_CELLS >> hash_bits
        docs_per_language = dict(
            examples.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(max_languages + 1)
            .collect()
        )
        if len(docs_per_language) > max_languages:
            raise DataQualityError(
                f"More than {max_languages} languages do not fit in a model of {hash_bits} hash bits"
            )

        counts = _count_ngrams(examples, list(docs_per_language), hash_bits)
        # Ignore buckets unseen in every language and all-space n-grams. They are uninformative, and smoothing would
        # bias them towards languages with little training data.
        counts[
            :, _hash_char_ngrams(np.full(LONGEST_NGRAM, ord(" "), np.uint32), hash_bits)
        ] = 0
        is_observed = counts.any(axis=0)
        smoothed = counts[:, is_observed] + np.float32(smoothing)
        log_probabilities = np.zeros_like(counts)
        log_probabilities[:, is_observed] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        doc_counts = np.array(list(docs_per_language.values()), float)
        return cls(
            list(docs_per_language),
            np.log(doc_counts / doc_counts.sum()),
            log_probabilities,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred`` and its posterior probability ``score`` per row.

        Ties resolve to the first language in code point order. Null texts and texts without letters get ``und`` with
        score 0, as do all texts if the model has no languages. Long texts are not truncated. Duplicate rows and rows
        with a null id are preserved, other columns are dropped, and empty input returns an empty DataFrame.
        """
        labels = [*self.languages, UNDETERMINED]
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.log_priors, self.log_probabilities)
        )

        @arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            label_idx, posterior = _predict_language(texts, *broadcast_model.value)
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(label_idx), posterior], ["lang_pred", "score"]
            )

        return docs.select("doc_id", classify(sanitize_text()).alias("guess")).select(
            "doc_id", "guess.*"
        )


def _count_ngrams(
    examples: DataFrame, languages: Sequence[str], hash_bits: int
) -> np.ndarray:
    """Build the language-by-bucket count matrix. Each task pre-aggregates and shuffles only its non-zero cells."""
    n_cells = len(languages) << hash_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            row_offsets = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
                << hash_bits
            )
            for text_slice, indptr, buckets in _iter_csr_blocks(
                batch["text"], hash_bits
            ):
                np.add.at(
                    counts,
                    buckets + np.repeat(row_offsets[text_slice], np.diff(indptr)),
                    1,
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    totals = (
        examples.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    matrix = np.zeros(n_cells, np.float32)
    matrix[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return matrix.reshape(len(languages), 1 << hash_bits)


def _predict_language(
    texts: pa.Array, log_priors: np.ndarray, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and posterior of each text's most likely language, or ``(n_languages, 0)`` if undetermined."""
    n_languages, n_buckets = log_probabilities.shape
    if not n_languages:
        return np.zeros(len(texts), int), np.zeros(len(texts))
    scores = np.tile(log_priors, (len(texts), 1))
    for text_slice, indptr, buckets in _iter_csr_blocks(
        texts, n_buckets.bit_length() - 1
    ):
        for language_idx, bucket_log_probs in enumerate(log_probabilities):
            scores[text_slice, language_idx] += segment_sums(
                bucket_log_probs.take(buckets), indptr
            )
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return np.where(has_letter, scores.argmax(axis=1), n_languages), np.where(
        has_letter, posterior, 0.0
    )


def _iter_csr_blocks(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield compressed sparse row (CSR) blocks that sum to the text-by-bucket n-gram count matrix.

    Each block is a tuple of the slice of texts it covers, the row pointers and the column indices. A long text spans
    multiple blocks. Texts are separated by spaces so that no n-gram spans two texts.
    """
    separator = " " * (LONGEST_NGRAM - 1)
    for text_slice in iter_text_slices(texts, BLOCK):
        lowercased = pc.utf8_lower(texts[text_slice])
        code_points = np.frombuffer(
            separator.join(["", *lowercased.to_pylist(), ""]).encode("utf-32-le"),
            np.uint32,
        )
        offsets = lengths_to_offsets(
            pc.utf8_length(lowercased).to_numpy() + len(separator)
        )
        for start in range(0, offsets[-1], BLOCK):
            indptr = np.clip(offsets - start, 0, BLOCK) * LONGEST_NGRAM
            yield text_slice, indptr, _hash_char_ngrams(
                code_points[start : start + BLOCK + len(separator)], hash_bits
            )


def _hash_char_ngrams(code_points: np.ndarray, hash_bits: int) -> np.ndarray:
    """Return the hash buckets of the n-grams ending at each character with at least ``LONGEST_NGRAM - 1`` before it.

    Expects lowercased input. ASCII non-letters are treated as spaces.
    """
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)
    n_positions = len(code_points) - LONGEST_NGRAM + 1
    buckets = np.empty((n_positions, LONGEST_NGRAM), np.intp)
    hashes = np.zeros(n_positions, np.uint32)
    for order, start in enumerate(reversed(range(LONGEST_NGRAM))):
        hashes = hashes * _ROLL + code_points[start : start + n_positions]
        buckets[:, order] = (hashes * _SPREAD) >> np.uint32(32 - hash_bits)
    return buckets.ravel()
