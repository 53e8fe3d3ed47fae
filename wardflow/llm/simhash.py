"""Near-duplicate document detection with 64-bit SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from wardflow.llm.components import connected_components
from wardflow.llm.hamming_trie import MAX_SUBTRIE_KEYS, find_spanning_edges
from wardflow.llm.rows import ROW_KEY, select_by_row_key, row_key
from wardflow.operators.joins import join_lookup
from wardflow.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Shingles per batch, small enough that the per-bit counts fit in 16 bits.
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has the fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_keys: int = MAX_SUBTRIE_KEYS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for each row of ``docs``.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in a document's connected component, and ``kept`` marks the document with that
    id, along with any duplicates of its row. Null ids sort last. Null and empty texts are matched like any other, and
    long texts are not truncated. Other columns are dropped, and empty input gives empty output. ``max_subtrie_keys``
    bounds memory use per task and does not affect the result.
    """
    fingerprints_df = materialize(
        docs.select(
            "doc_id", row_key(), fingerprint(col("text"), shingle_words).alias("key")
        )
    )
    roots_df = connected_components(
        find_spanning_edges(fingerprints_df, max_distance, max_subtrie_keys)
    ).withColumnRenamed("node", "key")
    clustered_df = join_lookup(fingerprints_df, roots_df, "key", "left").withColumn(
        "root", coalesce("root", "key")
    )

    # Most components are singletons, which need no row in this lookup table.
    canonical_df = (
        clustered_df.groupBy("root")
        .agg(F.min(ROW_KEY).alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    canonical_key = coalesce("first", ROW_KEY)
    return join_lookup(clustered_df, canonical_df.drop("size"), "root", "left").select(
        "doc_id",
        col("key").alias("fingerprint"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col(ROW_KEY)).alias("kept"),
        ROW_KEY,
    )


def remove_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each :func:`find_near_duplicates` component."""
    return select_by_row_key(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )
