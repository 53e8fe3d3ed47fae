"""Inputs to the quality classifier: votes from heuristic labeling functions, and hashed features.

Both assume a language with whitespace-delimited words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.batches import (
    TokenizedTexts,
    combine_hashes,
    hash_strings,
    offsets_to_segment_ids,
    lag_within_segments,
    segment_means,
    split_words,
)
from wardflow.llm.label_model import ABSTAIN, BAD, GOOD


class LabelingFunction(NamedTuple):
    """A threshold rule that votes good at or beyond ``good`` and bad at or beyond ``bad``; either may be the larger.

    It abstains between the thresholds and on texts shorter than ``min_words``. ``measure`` names a signal from
    :func:`compute_signals`, expressed as a fraction of a text's words.
    """

    measure: str
    good: float
    bad: float
    min_words: int = 1


# Each kind of low-quality text (markup, all caps, menus, keyword lists, repetition) triggers several of these, which
# lets the label model compare them.
LABELING_FUNCTIONS = (
    LabelingFunction("malformed", good=0.15, bad=0.35, min_words=4),
    LabelingFunction("with_symbols", good=0.1, bad=0.3, min_words=4),
    LabelingFunction("in_capitals", good=0.2, bad=0.5, min_words=10),
    LabelingFunction("in_repeated_phrases", good=0.25, bad=0.5, min_words=10),
    LabelingFunction("stuttered", good=0.15, bad=0.3, min_words=10),
    LabelingFunction("most_frequent", good=0.15, bad=0.3, min_words=20),
    LabelingFunction("distinct", good=0.4, bad=0.2, min_words=20),
    LabelingFunction("function_words", good=0.15, bad=0.05, min_words=20),
    LabelingFunction("sentence_ends", good=0.02, bad=0.005, min_words=50),
    LabelingFunction("fresh_prose", good=0.7, bad=0.55, min_words=20),
)

FEATURES_PER_WORD = 3

# A word shape replaces each run of uppercase letters with "A", of other letters with "a" and of digits with "0".
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)

# Word shape patterns: a normally punctuated word or number, a symbol or repeated punctuation, a sentence-final word.
_WELL_FORMED_PATTERN = r"""^[(\["'\p{Pi}„¿¡]*[aA0]+([-'’.,:/][aA0]+)*[)\]"'\p{Pf}%]*[.,;:!?…。]?[)\]"'\p{Pf}]*$"""
_SYMBOL_PATTERN = r"[\pS#*&_\\{}]|[!?%]{2}"
_SENTENCE_END_PATTERN = r"""[aA0)"'\p{Pf}][.!?…。]["'\p{Pf}]?$"""

_MAX_FUNCTION_WORD_LENGTH = 3


class TextAnalysis(NamedTuple):
    """The words of a batch of texts, their shapes, and per-word flags for repetition within the same text."""

    words: TokenizedTexts
    shapes: TokenizedTexts
    ends_repeated_phrase: np.ndarray
    is_stutter: np.ndarray


def read(texts: pa.Array) -> TextAnalysis:
    """Split texts into words, compute word shapes and flag repetition.

    ``ends_repeated_phrase`` marks the last word of a trigram seen earlier in the text, and ``is_stutter`` marks a word
    equal to one of the previous two.
    """
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()

    lag1_codes = lag_within_segments(words.codes, words.offsets, -1)
    lag2_codes = lag_within_segments(lag1_codes, words.offsets, -1)
    trigram_hashes = offsets_to_segment_ids(words.offsets)
    for codes in (lag2_codes, lag1_codes, words.codes):
        trigram_hashes = combine_hashes(trigram_hashes, codes)
    return TextAnalysis(
        words,
        TokenizedTexts(
            shapes.dictionary,
            shapes.indices.to_numpy().astype(np.intp)[words.codes],
            words.offsets,
        ),
        pd.Index(trigram_hashes).duplicated(),
        (words.codes == lag1_codes) | (words.codes == lag2_codes),
    )


def compute_signals(analysis: TextAnalysis) -> dict[str, np.ndarray]:
    """Compute the quality signals of each text as fractions of its word count, keyed by signal name."""
    words, shapes, ends_repeated_phrase, is_stutter = analysis

    def matches_shape(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(shapes.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[shapes.codes]

    is_well_formed = matches_shape(_WELL_FORMED_PATTERN)
    is_short = (
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        <= _MAX_FUNCTION_WORD_LENGTH
    )
    word_masks = {
        "malformed": ~is_well_formed,
        "with_symbols": matches_shape(_SYMBOL_PATTERN),
        "in_capitals": matches_shape("^[^a]*A[^a]*$"),
        "in_repeated_phrases": ends_repeated_phrase,
        "stuttered": is_stutter,
        "function_words": is_well_formed & is_short & matches_shape("[aA]"),
        "sentence_ends": matches_shape(_SENTENCE_END_PATTERN),
        "fresh_prose": is_well_formed
        & matches_shape("a")
        & ~ends_repeated_phrase
        & ~is_stutter,
    }
    signals = {
        name: segment_means(mask, words.offsets) for name, mask in word_masks.items()
    }

    lengths = np.maximum(np.diff(words.offsets), 1)
    text_word_keys, counts = np.unique(
        offsets_to_segment_ids(words.offsets) << 32 | words.codes, return_counts=True
    )
    max_counts = np.zeros(len(lengths), np.intp)
    np.maximum.at(max_counts, text_word_keys >> 32, counts)
    distinct_counts = np.bincount(text_word_keys >> 32, minlength=len(lengths))
    return signals | {
        "most_frequent": max_counts / lengths,
        "distinct": distinct_counts / lengths,
    }


def votes(
    analysis: TextAnalysis, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    signals = compute_signals(analysis)
    lengths = np.diff(analysis.words.offsets)
    columns = []
    for measure, good_threshold, bad_threshold, min_words in labeling_functions:
        scaled_signal = (signals[measure] - bad_threshold) / (
            good_threshold - bad_threshold
        )
        vote = np.select(
            [lengths < min_words, scaled_signal >= 1, scaled_signal <= 0],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )
        columns.append(vote.astype(np.int8))
    return np.column_stack(columns)


def hash_features(analysis: TextAnalysis, hash_bits: int) -> np.ndarray:
    """Return the hash buckets of each word's features: the word, its shape, and the shape bigram ending at it.

    Repeated words hash to separate features, because unigram weights alone cannot capture repetition.
    """
    words, shapes, ends_repeated_phrase, is_stutter = analysis
    repetition_flags = ends_repeated_phrase + 2 * is_stutter
    shape_hashes = combine_hashes(
        hash_strings(shapes.vocabulary)[shapes.codes], repetition_flags
    )
    features = [
        combine_hashes(repetition_flags, hash_strings(words.vocabulary)[words.codes]),
        shape_hashes,
        combine_hashes(
            lag_within_segments(shape_hashes, words.offsets, 0), shape_hashes
        ),
    ]
    return (np.column_stack(features) >> np.uint64(64 - hash_bits)).astype(np.intp)
