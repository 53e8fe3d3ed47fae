"""Array helpers for the texts of one Arrow batch inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays take some tens of bytes per byte of text, so texts are worked on a few megabytes at a time.
SLICE_BYTES = 4 * 1024 * 1024

# 2**64 divided by the golden ratio, the usual multiplier for mixing bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut non-null ``texts`` into runs of whole texts with about ``limit`` bytes each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null ``texts`` end to end, and the offsets at which the texts start and end."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`bytes_of`, without a copy."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at white space. Whatever depends only on a word can then be worked out once per distinct word."""
    parts = pc.utf8_split_whitespace(texts)
    filled = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(filled).dictionary_encode()
    offsets = lengths_to_offsets(filled)[parts.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths start when laid end to end, and where the last one ends."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the segment that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values``; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=np.float64)
    return sums


def segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean of each segment of ``values``; 0 for an empty one."""
    return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def lag_within_segments(
    values: np.ndarray, offsets: np.ndarray, first: int
) -> np.ndarray:
    """For each element the one before it in its segment, or ``first`` at the start of a segment."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = first
    return shifted


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash of each ordered pair of integers."""
    mixed = (left.astype(np.uint64) + _GOLDEN_RATIO_64) * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += right.astype(np.uint64, copy=False)
    mixed *= _GOLDEN_RATIO_64
    return mixed
