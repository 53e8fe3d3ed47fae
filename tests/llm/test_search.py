"""Tests for phrase and proximity search in the positional index, and for contamination spans."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force, corpus
from wardflow.llm.decontamination import find_contamination
from wardflow.llm.inverted_index import PositionalIndex
from wardflow.operators import joins

RNG = random.Random(5)
TEXTS = [RNG.choices("aaabbcde", k=RNG.randint(0, 60)) for _ in range(30)]
PHRASES = [
    *(RNG.choices("abcde", k=RNG.randint(1, 5)) for _ in range(25)),
    ["a"] * 3,
    ["a", "absent"],
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PositionalIndex.build(
        corpus.make_docs_df(spark, [", ".join(words).upper() for words in TEXTS]), path
    )
    return PositionalIndex.open(spark, path)


def test_every_word_has_a_posting(index):
    expected = [
        (word, doc_id, position)
        for doc_id, words in enumerate(TEXTS)
        for position, word in enumerate(words)
    ]
    assert_same_rows(index.postings.collect(), expected)


@pytest.mark.parametrize(("slop", "broadcast_bytes"), [(0, 10**6), (2, 10**6), (1, 0)])
def test_search_matches_brute_force_scan(
    spark, index, monkeypatch, slop, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    phrases_df = spark.createDataFrame(
        [*enumerate(PHRASES), (98, []), (99, None)],
        "phrase_id int, terms array<string>",
    )
    expected = [
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in enumerate(PHRASES)
        for doc_id, words in enumerate(TEXTS)
        for span in brute_force.find_phrase_spans(words, phrase, slop)
    ]
    assert_same_rows(index.search(phrases_df, slop).collect(), expected)


def test_merges_overlapping_and_gapped_matches_into_spans(spark):
    docs_df = corpus.make_docs_df(
        spark,
        [
            "x One two three four x x five six seven",
            "one two um three",
            "three two one",
        ],
    )
    items = [("b", "one two three four"), ("a", "Five, six; seven.")]
    benchmark_df = spark.createDataFrame(items, "item_id string, text string")
    actual = sorted(
        find_contamination(docs_df, benchmark_df, window=3, slop=1).collect()
    )
    assert [tuple(row) for row in actual] == [
        (0, 10, 7, [(1, 5), (7, 10)], ["a", "b"]),
        (1, 4, 4, [(0, 4)], ["b"]),
        (2, 3, 0, [], []),
    ]
