"""Length-bucketed sequence batching, with bucket boundaries chosen to minimize padding.

Each sequence is padded to the upper boundary of its bucket. The boundaries are computed by dynamic programming over the
sequence length histogram, which has at most one row per length. Within a bucket, sequences are randomly ordered and
split into the largest batches that fit the token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    floor,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from wardflow.functions.columns import constant
from wardflow.llm.batches import lengths_to_offsets
from wardflow.llm.rows import with_shuffled_index
from wardflow.llm.tokenizing import END_ID, broadcast_tokenizer, token_count, token_ids
from wardflow.session import materialize, scratch_table

MAX_LENGTH = 8192
BUCKETS = 16
TOKEN_BUDGET = 65_536


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending upper boundaries of at most ``buckets`` buckets that minimize total padding.

    ``histogram`` maps each sequence length to its count. ``cost[end]`` is the minimum padded size of the ``end``
    shortest lengths using the buckets added so far. The optimal start of the next bucket is non-decreasing in its end,
    so each iteration uses the divide-and-conquer DP optimization instead of trying every start and end.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    cost = cum_counts * np.r_[0, lengths]
    backpointers = []
    for buckets_used in range(1, min(buckets, len(lengths))):
        next_cost = cost.copy()
        best_start = np.zeros(len(cost), int)
        stack = [(buckets_used + 1, len(lengths), buckets_used, len(lengths) - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                starts = slice(min_start, min(max_start, end - 1) + 1)
                candidate_costs = (
                    cost[starts]
                    + (cum_counts[end] - cum_counts[starts]) * lengths[end - 1]
                )
                start = min_start + int(candidate_costs.argmin())
                next_cost[end], best_start[end] = (
                    candidate_costs[start - min_start],
                    start,
                )
                stack += [
                    (min_end, end - 1, min_start, start),
                    (end + 1, max_end, start, max_start),
                ]
        cost = next_cost
        backpointers.append(best_start)

    ends = [len(lengths)]
    for best_start in reversed(backpointers):
        ends.append(best_start[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def plan_batches(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per training sequence with its batch assignment.

    Each document is encoded as its token ids plus an end token, so an empty text has length 1. Documents longer than
    ``max_length`` are split into multiple sequences, numbered by ``piece``; no tokens are dropped. A sequence covers
    ``n_tokens`` tokens from ``token_start`` and is padded to the ``padded_length`` of its ``bucket``. It is assigned to
    ``slot`` in batch ``batch_id``; both are zero-based and contiguous. Only the last batch of a bucket can be partial.

    Duplicate rows are each batched, null text is treated as empty, and null ids are preserved. Sequences of equal
    length are ordered by a hash of their id. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    _validate_sizes(max_length, buckets, token_budget)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    doc_lengths = materialize(
        docs.select("doc_id", token_count(tokenizer).alias("doc_tokens"))
    )
    return _assign_batches(
        _split_into_sequences(doc_lengths, max_length), buckets, token_budget
    )


def build_padded_batches(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    tokenizer_path: str | None = None,
    pad_id: int = END_ID,
) -> DataFrame:
    """Build the batches of :func:`plan_batches`, with ``doc_ids``, ``lengths`` and padded ``input_ids`` by slot."""
    _validate_sizes(max_length, buckets, token_budget)
    encoded = docs.select(
        "doc_id",
        token_ids(broadcast_tokenizer(docs.sparkSession, tokenizer_path)).alias("ids"),
    )
    chunks = _split_into_sequences(
        encoded.withColumn("doc_tokens", size("ids").cast("bigint")), max_length
    )
    chunk_tokens = F.slice("ids", col("token_start").cast("int") + 1, col("n_tokens"))
    sequences = _assign_batches(
        scratch_table(chunks.withColumn("ids", chunk_tokens)), buckets, token_budget
    )

    padded_ids = concat(
        "ids", array_repeat(lit(pad_id), col("padded_length") - col("n_tokens"))
    )
    entries = sort_array(
        collect_list(struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
    )
    return sequences.groupBy("batch_id", "bucket").agg(
        entries["doc_id"].alias("doc_ids"),
        entries["n_tokens"].alias("lengths"),
        entries["ids"].alias("input_ids"),
    )


def _validate_sizes(max_length: int, buckets: int, token_budget: int) -> None:
    if not (buckets > 0 and 0 < max_length <= token_budget):
        raise ValueError(
            "There must be a bucket, and the token budget must hold a sequence of the greatest length"
        )


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    """Split each document of ``doc_tokens`` tokens into chunks of at most ``max_length``, with one row per chunk."""
    chunk_starts = sequence(lit(0), col("doc_tokens") - 1, lit(max_length))
    chunk_length = least(col("doc_tokens") - col("token_start"), lit(max_length)).cast(
        "int"
    )
    chunks = docs.select("*", posexplode(chunk_starts).alias("piece", "token_start"))
    return chunks.withColumn("n_tokens", chunk_length).drop("doc_tokens")


def _assign_batches(sequences: DataFrame, buckets: int, token_budget: int) -> DataFrame:
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = np.array(find_optimal_boundaries(histogram, buckets), np.int64)
    bucket_sizes = np.zeros_like(boundaries)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        np.array(list(histogram.values()), np.int64),
    )
    batch_sizes = token_budget // boundaries
    batch_offsets = lengths_to_offsets((bucket_sizes + batch_sizes - 1) // batch_sizes)

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return get(constant(values.tolist(), "array<bigint>"), "bucket")

    bounds_below = F.filter(
        constant(boundaries.tolist(), "array<int>"),
        lambda boundary: boundary < col("n_tokens"),
    )
    bucketed = sequences.withColumn("bucket", size(bounds_below))
    indexed = with_shuffled_index(
        bucketed, "bucket", struct("doc_id", "piece", "n_tokens"), "place"
    )
    return indexed.withColumns(
        {
            "padded_length": lookup_by_bucket(boundaries).cast("int"),
            "batch_id": lookup_by_bucket(batch_offsets)
            + floor(col("place") / lookup_by_bucket(batch_sizes)),
            "slot": (col("place") % lookup_by_bucket(batch_sizes)).cast("int"),
        }
    ).drop("place")
