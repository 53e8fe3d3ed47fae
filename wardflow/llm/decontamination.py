"""Benchmark decontamination: find corpus passages that overlap a benchmark, using a positional inverted index."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from wardflow.llm.inverted_index import PositionalIndex, extract_terms
from wardflow.operators.joins import join_lookup
from wardflow.session import materialize, get_shared_scratch_dir
from wardflow.sources.storage import Storage

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``terms`` for each distinct sliding window (n-gram) of ``window`` words.

    A shorter item with at least one word produces a single window.
    """
    items = benchmark.select(
        "item_id", extract_terms(col("text")).alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window))
    return items.select("item_id", explode(windows).alias("terms")).distinct()


def find_occurrences(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``item_id`` for each match of a benchmark window in the index.

    A ``slop`` above 0 also matches windows with up to that many inserted words.
    """
    # Search once per distinct window, even if items share it. Terms contain no spaces, so the joined text is unique.
    phrase_id = unhex(sha2(array_join("terms", " "), 256))
    windows = materialize(
        build_benchmark_windows(benchmark, window).withColumn("phrase_id", phrase_id)
    )
    matches = index.search(windows.select("phrase_id", "terms").distinct(), slop)
    return join_lookup(matches, windows.drop("terms"), "phrase_id").drop("phrase_id")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Report the benchmark overlap for each row of ``docs``.

    ``spans`` holds the merged ranges of matched words as ``start`` and ``end`` (exclusive) positions, which cover
    ``n_hit`` of the document's ``n_words``. ``item_ids`` holds the sorted ids of the matched items. Items with a null
    id are searched for but not listed, and items with the same id count as one. Rows with the same ``doc_id`` are
    evaluated as one document; rows with a null id are identified by their text. Null or empty text has no words, and
    long text is indexed in full. An empty benchmark produces no matches. Other columns are dropped.
    """
    with _temporary_index(docs) as index:
        occurrences = materialize(find_occurrences(index, benchmark, window, slop))
        lengths = materialize(index.document_lengths())
    matched_items = occurrences.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    overlap_stats = lengths.join(
        _merge_spans(occurrences).join(matched_items, "doc_id"), "doc_id", "left"
    )
    return (
        docs.select("doc_id", _index_doc_id().alias("index_id"))
        .join(overlap_stats.withColumnRenamed("doc_id", "index_id"), "index_id", "left")
        .select(
            "doc_id",
            *(
                coalesce(count_col, lit(0)).alias(count_col)
                for count_col in ("n_words", "n_hit")
            ),
            *(
                coalesce(array_col, array()).alias(array_col)
                for array_col in ("spans", "item_ids")
            ),
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` with no benchmark overlap, as defined by :func:`find_contamination`."""
    with _temporary_index(docs) as index:
        matched_ids = (
            find_occurrences(index, benchmark, window, slop)
            .selectExpr("doc_id AS index_id")
            .distinct()
        )
        contaminated_ids = materialize(matched_ids)
    keyed_docs = docs.select(
        _index_doc_id().alias("index_id"), struct("*").alias("row")
    )
    return join_lookup(keyed_docs, contaminated_ids, "index_id", "left_anti").select(
        "row.*"
    )


def _index_doc_id() -> Column:
    return coalesce(col("doc_id").cast("bigint"), xxhash64(coalesce("text", lit(""))))


@contextmanager
def _temporary_index(docs: DataFrame) -> Iterator[PositionalIndex]:
    spark = docs.sparkSession
    with Storage(spark).temporary_folder(
        get_shared_scratch_dir(spark), "index"
    ) as index_dir:
        yield PositionalIndex.build(
            docs.select(_index_doc_id().alias("doc_id"), "text"),
            f"{index_dir}/postings",
        )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences into ``spans``, with total length ``n_hit``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.select("doc_id", "start", "end")
        .distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
