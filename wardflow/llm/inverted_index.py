"""A positional inverted index with phrase and proximity search, implemented with Spark built-in functions only.

The index is a directory of Parquet files with one posting per word in the corpus: ``term``, ``doc_id`` and
``position``. As in a search engine, it is partitioned by document: each task writes the postings for its input
documents to a separate file, clustered by term. Building the index therefore needs no shuffle, and the posting list of
a frequent term is spread across all files.

A search starts from each phrase's rarest term. Subtracting the term's phrase offset from its positions gives the
candidate start positions. These are intersected with the offset-adjusted postings of the second rarest term, and the
few remaining candidates are verified against all terms. The long posting lists of frequent terms are joined only in
that last step, and only for documents that still have a candidate. Every intersection includes document and position
in its join key, which avoids skew.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    every,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from wardflow.operators.joins import join_lookup
from wardflow.session import materialize

# Matches a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually because Java then
# matches them by table lookup, which is twice as fast as using a few ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

POSTINGS_SCHEMA = "term string, doc_id bigint, position int"

_CANDIDATE_KEYS = ("phrase_id", "doc_id", "start")


def extract_terms(text: Column) -> Column:
    """Split a text into an ordered array of terms, lowercasing ASCII letters only. Returns null for null text."""
    return transform(_extract_words(text), _lower_ascii)


@dataclass(frozen=True)
class PositionalIndex:
    """The persisted postings of a corpus. Positions are zero-based word indices."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index every word in ``docs`` and write the postings to the new directory ``path``.

        Rows with the same id are indexed as one document with overlapping positions. Rows with a null id never match.
        """
        words = docs.select(
            "doc_id", posexplode(_extract_words(col("text"))).alias("position", "word")
        )
        postings = words.select(
            _lower_ascii(col("word")).alias("term"),
            col("doc_id").cast("bigint"),
            "position",
        )
        # Sorting by the term's hash clusters postings as well as sorting by the term, and enables radix sort.
        postings.sortWithinPartitions(F.hash("term")).write.parquet(
            path, compression="zstd"
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    def document_lengths(self) -> DataFrame:
        """Return the word count ``n_words`` for each document with at least one word."""
        return self.postings.groupBy("doc_id").agg(
            (F.max("position").cast("bigint") + 1).alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, which must have a unique ``phrase_id`` and an array of ``terms``.

        Terms must appear in order, with at most ``slop`` intervening words in total; 0 requires an exact match.
        Returns one row per ``phrase_id``, ``doc_id`` and ``start``, where ``end`` is the exclusive end position of the
        shortest match from that start. A phrase with no terms never matches.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        query_terms = phrases.select(
            "phrase_id", posexplode("terms").alias("offset", "term")
        )
        postings = _filter_by_terms(self.postings, query_terms)
        probe_plans = materialize(_order_probes_by_frequency(query_terms, postings))

        candidates = materialize(self._candidates(probe_plans, slop))
        candidate_postings = join_lookup(
            postings, candidates.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        probes = join_lookup(candidates, probe_plans, "phrase_id").select(
            *_CANDIDATE_KEYS, size("probes").alias("length"), inline("probes")
        )
        matches = (
            _match_postings(probes, candidate_postings, slop)
            .groupBy(*_CANDIDATE_KEYS, "length")
            .agg(sort_array(collect_list(struct("offset", "shift"))).alias("found"))
            .withColumn("reached", _match_terms_in_order(col("found")))
        )
        is_full_match = (col("reached.offset") == col("length")) & (
            col("found")[0]["shift"] == 0
        )
        end = col("start") + col("length") + col("reached.shift")
        return matches.filter(is_full_match).select(*_CANDIDATE_KEYS, end.alias("end"))

    def _candidates(self, probe_plans: DataFrame, slop: int) -> DataFrame:
        """Return the candidate start positions that match the two rarest terms of each phrase."""
        rarest_probe = col("probes")[0]
        anchors = probe_plans.select(
            "phrase_id",
            rarest_probe["term"].alias("term"),
            rarest_probe["offset"].alias("offset"),
            coalesce(get("probes", 1), rarest_probe).alias("second"),
        )
        candidate_starts = (
            join_lookup(self.postings, anchors, "term")
            .withColumn("shift", _explode_shifts(slop))
            .select(
                "phrase_id",
                "doc_id",
                expr("position - offset - shift AS start"),
                "second.*",
            )
            .filter(col("start") >= 0)
        )
        second_term_postings = _filter_by_terms(
            self.postings, anchors.select("second.term")
        )
        return (
            _match_postings(candidate_starts, second_term_postings, slop)
            .select(*_CANDIDATE_KEYS)
            .distinct()
        )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _lower_ascii(word: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used only for ASCII words.
    """
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def _filter_by_terms(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    return join_lookup(
        postings, query_terms.select("term").distinct(), "term", "left_semi"
    )


def _order_probes_by_frequency(
    query_terms: DataFrame, postings: DataFrame
) -> DataFrame:
    """Build each phrase's ``probes``, an array of (term, offset) structs sorted by ascending term frequency.

    Phrases containing a term that is not in the index are dropped.
    """
    term_frequencies = postings.groupBy("term").count()
    sorted_probes = sort_array(
        collect_list(struct("count", struct("term", "offset").alias("probe")))
    )
    return (
        join_lookup(query_terms, term_frequencies, "term", "left")
        .groupBy("phrase_id")
        .agg(
            sorted_probes["probe"].alias("probes"),
            every(isnotnull("count")).alias("possible"),
        )
        .filter("possible")
        .drop("possible")
    )


def _explode_shifts(slop: int) -> Column:
    """Generate one row per allowed shift, 0 to ``slop``, of a term past its position in the exact phrase."""
    return explode(sequence(lit(0), lit(slop))) if slop else lit(0)


def _match_postings(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Return the probes whose ``term`` occurs at ``start + offset + shift``, with one row per matching ``shift``."""
    shifted = probes.withColumn("shift", _explode_shifts(slop)).withColumn(
        "position", expr("start + offset + shift")
    )
    return shifted.join(postings, ["doc_id", "position", "term"], "left_semi")


def _match_terms_in_order(term_matches: Column) -> Column:
    """Greedily match each term at its earliest position after the previous term.

    Returns a struct of the next ``offset`` to match and the ``shift`` of the last matched term.
    """

    def make_state(offset: Column, shift: Column) -> Column:
        return struct(offset.alias("offset"), shift.alias("shift"))

    def advance_state(acc: Column, term: Column) -> Column:
        is_next_term = (term["offset"] == acc["offset"]) & (
            term["shift"] >= acc["shift"]
        )
        return when(
            is_next_term, make_state(term["offset"] + 1, term["shift"])
        ).otherwise(acc)

    return aggregate(term_matches, make_state(lit(0), lit(0)), advance_state)
