"""Test the language, quality and toxicity models against their definitions."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from wardflow.errors import DataQualityError
from wardflow.llm import kneser_ney, language
from wardflow.llm.label_model import ABSTAIN, LabelModel
from wardflow.llm.language import LanguageModel
from wardflow.llm.quality import QualityModel
from wardflow.llm.sampling import limit_distinct_texts, sample_by_hash
from wardflow.llm.toxicity import ToxicityModel


def test_naive_bayes_posterior_matches_reference(spark, monkeypatch):
    def extract_ngrams(text: str) -> list[str]:
        padded = f"   {text.lower().replace('!', ' ')}   "
        ngrams = (
            padded[end - length : end]
            for end in range(4, len(padded) + 1)
            for length in range(1, 5)
        )
        return [ngram for ngram in ngrams if ngram.strip()]

    examples = [("abba cab", "x"), ("Baba!", "x"), ("çab dada", "y"), ("ignored", None)]
    counts = {
        label: Counter(
            g for text, lang in examples if lang == label for g in extract_ngrams(text)
        )
        for label in "xy"
    }
    vocabulary = set(counts["x"] + counts["y"])

    def joint_score(text: str, label: str) -> float:
        total = counts[label].total() + 0.1 * len(vocabulary)
        likelihoods = (
            (counts[label][ngram] + 0.1) / total
            for ngram in extract_ngrams(text)
            if ngram in vocabulary
        )
        return math.prod(likelihoods) * {"x": 2, "y": 1}[label]

    monkeypatch.setattr(language, "BLOCK", 5)
    texts = ["ab", "DA", "ça ba", "zz"]
    model = LanguageModel.fit(
        spark.createDataFrame(examples, "text string, lang string")
    )
    for text, row in zip(
        texts, sorted(model.predict(corpus.make_docs_df(spark, texts)).collect())
    ):
        assert row.lang_pred == max("xy", key=lambda label: joint_score(text, label))
        assert row.score == pytest.approx(
            joint_score(text, row.lang_pred)
            / (joint_score(text, "x") + joint_score(text, "y")),
            rel=1e-4,
        )


def test_language_model_rejects_too_many_languages_to_broadcast(spark):
    with pytest.raises(DataQualityError, match="More than 256 languages"):
        LanguageModel.fit(
            spark.range(300).selectExpr("'a' AS text", "string(id) AS lang")
        )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    good_accuracy = np.array([0.99, 0.97, 0.96, 0.98, 0.99])
    bad_accuracy = np.array([0.9, 0.5, 0.7, 0.3, 0.8])
    labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < np.where(labels == 1, good_accuracy, bad_accuracy),
        labels,
        -labels,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*good_accuracy, *bad_accuracy], abs=0.02
    )
    model_preds = np.sign(model.posterior(votes) - 0.5)
    majority_preds = np.sign(votes.sum(axis=1) + 0.5)
    assert (model_preds == labels.ravel()).mean() > (
        majority_preds == labels.ravel()
    ).mean() + 0.02


@pytest.mark.parametrize("junk_per_kind", [0, 20])
def test_quality_filter_keeps_clean_docs_when_junk_is_absent_or_dominant(
    spark, junk_per_kind
):
    # Synthetic junk: a navigation menu, all-caps text, markup and repetition.
    corruptions = (
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(f"<{word}/>" for word in words),
        lambda words: " ".join(words[:2] * 50),
    )
    clean = [corpus.prose(seed, 3 + 7 * seed) for seed in range(40)]
    junk = [
        corrupt(corpus.prose(100 + seed).split())
        for corrupt in corruptions
        for seed in range(junk_per_kind)
    ]
    docs = corpus.make_docs_df(spark, clean + junk)
    assert sorted(
        row.doc_id for row in QualityModel.fit(docs).keep_good(docs).collect()
    ) == list(range(40))


def test_sampling_deduplicates_and_respects_row_and_byte_limits(spark):
    texts_df = spark.range(3000).selectExpr(
        "if(id < 1000, 'copy', lpad(id, 10, '0')) AS text"
    )
    sampled_df = sample_by_hash(texts_df, "text", 300)
    row_limited = limit_distinct_texts(sampled_df, 50, 10**6).collect()
    byte_limited = limit_distinct_texts(sampled_df, 300, 205).collect()
    assert len(set(row_limited)) == len(row_limited) == 50 and set(byte_limited) < set(
        row_limited
    )
    assert 195 < sum(len(row.text) for row in byte_limited) <= 205


SENTENCES = [
    ("a b a b c", 0),
    ("b a b a", 0),
    ("c a c a d", 1),
    ("d d a c a", 1),
    ("b d", 1),
]


def next_word_probabilities(models, context: str) -> np.ndarray:
    tokens, offsets = kneser_ney.tokenize(
        pa.array([f"{context} {word}" for word in "abcdz"])
    )
    return kneser_ney.token_probabilities(models, tokens, offsets)[offsets[1:] - 1]


@pytest.mark.parametrize(("order", "min_evidence"), [(1, 1.0), (3, 1.0)])
def test_kneser_ney_probabilities_sum_to_one_for_any_context(
    spark, order, min_evidence
):
    models = kneser_ney.fit_models(
        spark.createDataFrame(SENTENCES, "text string, label int"), order, min_evidence
    )
    for context in ("", "a", "c a", "z", "d z b"):
        assert next_word_probabilities(models, context).sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-5
        )
    assert next_word_probabilities(models, "")[3].argmax() == 1


def test_both_classes_fall_back_to_pooled_kneser_ney_without_evidence(spark):
    bigrams = Counter(
        pair
        for text, _ in SENTENCES
        for pair in zip(["^", *text.split()], text.split())
    )

    def interpolate(counts: Counter, word: str, lower_order_prob: float) -> float:
        discounted = {
            token: count - 0.75 for token, count in counts.items() if count > 1
        }
        return (
            discounted.get(word, 0)
            + (counts.total() - sum(discounted.values())) * lower_order_prob
        ) / counts.total()

    continuation_counts = Counter(word for _, word in bigrams)
    counts_after_a = Counter(
        {
            word: count
            for (prev_word, word), count in bigrams.items()
            if prev_word == "a"
        }
    )
    expected = [
        interpolate(counts_after_a, word, interpolate(continuation_counts, word, 1 / 5))
        for word in "abcdz"
    ]
    models = kneser_ney.fit_models(
        spark.createDataFrame(SENTENCES, "text string, label int")
    )
    np.testing.assert_allclose(
        next_word_probabilities(models, "a").T, [expected] * 2, rtol=1e-5
    )


def test_toxicity_model_detects_unseen_insult_variant_at_end_of_text(spark):
    # The insults are synthetic.
    def make_toxic_text(seed: int, insult: str) -> str:
        return (
            f"{corpus.prose(seed)} {insult} {corpus.prose(-seed, 3)} {insult.upper()}!"
        )

    insults = [random.Random(seed).choice(["zorgul", "zorguls"]) for seed in range(200)]
    texts = [
        corpus.prose(seed) if seed % 4 else make_toxic_text(seed, insult)
        for seed, insult in enumerate(insults)
    ]
    docs = corpus.make_docs_df(spark, texts)
    labels = docs.select("doc_id", (col("doc_id") % 4 == 0).alias("toxic"))
    test_docs = corpus.make_docs_df(
        spark,
        [make_toxic_text(500, "zorgulish"), corpus.prose(501), corpus.prose(502, 5000)],
    )
    scores = sorted(
        ToxicityModel.fit(docs, labels, max_rows_per_class=100)
        .score(test_docs)
        .collect()
    )
    assert [row.predicted for row in scores] == [1, 0, 0]
