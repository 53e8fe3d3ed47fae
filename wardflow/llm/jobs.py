"""Jobs that run each corpus operator on the full tables of a data directory and report one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
)

from wardflow.llm import packing, quality, simhash, tables, toxicity
from wardflow.llm.decontamination import WINDOW_WORDS, find_contamination
from wardflow.llm.exact_dedup import find_exact_duplicates
from wardflow.llm.language import LanguageModel
from wardflow.llm.rows import with_shuffled_index
from wardflow.llm.sharding import assign_shards
from wardflow.llm.token_records import read_token_records, write_token_records
from wardflow.llm.warc import read_warc, write_warc
from wardflow.session import materialize
from wardflow.sources.warehouse import EXPORTS, Warehouse

SHARDS = 24

# Size of a document's id, which counts towards its size in a shard in addition to the text.
ID_BYTES = 8


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of every document."""
    docs = tables.documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard by id, a slot in that shard, and the shard it would get with ``shards + 1``."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = tables.documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = materialize(assign_shards(doc_metadata, shards))
    indexed = with_shuffled_index(
        sharded, "shard", struct("doc_id", "text_crc32"), "slot"
    )
    return assign_shards(indexed, shards + 1, name="grown_shard")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and flag the one to keep in each group."""
    groups = find_exact_duplicates(tables.documents(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Count the words in each document that overlap with benchmark items, matching on ``window``-word n-grams."""
    overlaps = find_contamination(
        tables.documents(spark, data_dir),
        tables.benchmark(spark, data_dir),
        window,
        slop,
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def length_buckets(
    spark: SparkSession,
    data_dir: str,
    max_length: int = packing.MAX_LENGTH,
    buckets: int = packing.BUCKETS,
    token_budget: int = packing.TOKEN_BUDGET,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Assign each document's tokens to length-bucketed batches, minimizing padding for the given bucket count."""
    return packing.plan_batches(
        tables.documents(spark, data_dir),
        max_length,
        buckets,
        token_budget,
        tokenizer_path,
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicates(
        tables.documents(spark, data_dir), shingle_words, max_distance
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export pages as WARC archives, deduplicating large payloads, and return a summary of the written records."""
    with Warehouse(spark, output_dir).new_version(
        EXPORTS, "page_archives"
    ) as export_dir:
        write_warc(tables.pages(spark, data_dir), export_dir)
    return read_warc(spark, export_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Export documents as binary records of token ids and return a summary of the written records."""
    with Warehouse(spark, output_dir).new_version(EXPORTS, "token_records") as path:
        write_token_records(tables.documents(spark, data_dir), path, tokenizer_path)
    return read_token_records(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def score_quality(
    spark: SparkSession,
    data_dir: str,
    min_score: float = quality.MIN_SCORE,
    max_train_rows: int = quality.MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train a quality model on the corpus itself, then score every document and flag the ones to keep."""
    docs = tables.documents(spark, data_dir)
    return quality.QualityModel.fit(docs, max_train_rows=max_train_rows).score(
        docs, min_score
    )


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    threshold: float = toxicity.THRESHOLD,
    max_rows_per_class: int = toxicity.MAX_ROWS_PER_CLASS,
) -> DataFrame:
    """Train a toxicity model on the labels of 75% of the documents and score every document."""
    docs = tables.documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    labels = tables.labels(spark, data_dir).filter(~is_held_out)
    scored = toxicity.ToxicityModel.fit(
        docs, labels, max_rows_per_class=max_rows_per_class
    ).score(docs, threshold)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row belongs to ``fold`` out of ``of`` folds.

    Folds are assigned by the CRC-32 of the id as a string, so any tool can reproduce the split. Rows with a null id
    belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
