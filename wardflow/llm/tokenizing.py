"""Text tokenization on executors with the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from wardflow.llm.batches import (
    texts_to_bytes,
    lengths_to_offsets,
    iter_text_slices,
    bytes_to_texts,
)
from wardflow.llm.rows import sanitize_text
from wardflow.operators.joins import MAX_BROADCAST_BYTES

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

# Each task caches the token ids of up to this many text pieces (about 50 MB), then clears its cache.
MAX_CACHED_PIECES = 1_000_000

_PIECES_PER_CALL = 512

# UTF-8 lead bytes of non-ASCII whitespace: one value for two-byte sequences, and a range for three-byte sequences.
_SHORT_SPACE_LEAD = 0xC2
_LONG_SPACE_LEADS = (0xE1, 0xE3)

# A piece that the byte-level pre-tokenizer does not split: Latin or Cyrillic letters with an optional leading space.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+\z"

# A byte-level vocabulary maps these bytes, which are non-printable in Latin-1, to the characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = np.arange(256, dtype="<u2")
_BYTE_SYMBOLS[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a driver-local tokenizer file to the executors; by default the byte-level BPE in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if os.path.getsize(path) > MAX_BROADCAST_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_count(tokenizer: Broadcast) -> Column:
    """Return the number of token ids that :class:`Encoder` produces for each ``text``, including the end id."""

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    encoder.encode(texts[chunk]).value_lengths()
                    for chunk in iter_text_slices(texts)
                ]
            )

    return count_tokens(sanitize_text())


def token_ids(tokenizer: Broadcast, end_id: int = END_ID) -> Column:
    """Return the token ids that :class:`Encoder` produces for each ``text``, as an array column."""

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer.value, end_id)
        for texts in batches:
            encoded = pa.concat_arrays(
                [encoder.encode(texts[chunk]) for chunk in iter_text_slices(texts)]
            )
            yield encoded.cast(pa.list_(pa.int32()))

    return encode(sanitize_text())


class Encoder:
    """Encodes each text exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does, then appends ``end_id``.

    A byte-level BPE never merges across certain boundaries, such as the space before a word. Texts are split into
    pieces at those boundaries, and each distinct piece is tokenized once and cached, which avoids most of the
    tokenizer's work. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if hasattr(self._tokenizer.model, "_resize_cache"):
            # Disable the model's word cache: it outlives the model, so worker memory would grow with every task.
            self._tokenizer.model._resize_cache(0)
        self._end_id = end_id
        self._closers = _get_word_boundary_mask(json.loads(tokenizer_json))
        self._forget()

    @property
    def largest_id(self) -> int:
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        data, offsets = texts_to_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[offsets] = True
        if self._closers is not None:
            is_split_point[: len(data)] |= _find_safe_split_points(data, self._closers)
        split_points = np.flatnonzero(is_split_point)

        pieces = bytes_to_texts(data, split_points).dictionary_encode()
        ids_by_piece = self._look_up(pieces.dictionary).take(pieces.indices)
        token_offsets = ids_by_piece.offsets.to_numpy()[
            np.searchsorted(split_points, offsets)
        ]
        ids = np.insert(ids_by_piece.values.to_numpy(), token_offsets[1:], self._end_id)
        return pa.LargeListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets)), ids
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def _look_up(self, pieces: pa.Array) -> pa.LargeListArray:
        if (
            len(self._pieces) > MAX_CACHED_PIECES
            or self._pieces.nbytes > 32 * MAX_CACHED_PIECES
        ):
            self._forget()
        # Look up the cached entries in the pieces, not the reverse, because the hash table is rebuilt on every call.
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            pieces.take(cache_misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_word &= self._closers is not None
        for indices, tokenize in (
            (cache_misses[is_word], self._merge),
            (cache_misses[~is_word], self._tokenize),
        ):
            cache_indices[indices] = len(self._pieces) + np.arange(len(indices))
            uncached = pieces.take(indices)
            batches = [
                uncached[start : start + _PIECES_PER_CALL]
                for start in range(0, len(uncached), _PIECES_PER_CALL)
            ]
            self._pieces = pa.concat_arrays([self._pieces, uncached])
            self._ids = pa.concat_arrays([self._ids, *map(tokenize, batches)])
        return self._ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.LargeListArray:
        """Encode plain words directly with the tokenizer's model, since they need no pre-tokenization."""
        data, offsets = texts_to_bytes(words)
        symbols = _BYTE_SYMBOLS[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        tokens_by_word = [
            tokenize(symbols[start:stop]) for start, stop in pairwise(offsets.tolist())
        ]
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(tokens_by_word)), np.int32
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.fromiter(map(len, tokens_by_word), int)), ids
        )

    def _tokenize(self, pieces: pa.Array) -> pa.LargeListArray:
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(pieces)
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoding.ids, np.int32)
        )


def _get_word_boundary_mask(config: dict) -> np.ndarray | None:
    """Return a mask of the bytes that always start a new token after a letter or digit, or None if not guaranteed."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    reserved_chars = set("".join(token["content"] for token in added_tokens))
    is_plain_byte_level = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(token["content"].isalpha() for token in added_tokens)
        and not any(map(str.isspace, reserved_chars))
    )
    return (
        _make_byte_mask(set(string.punctuation + string.whitespace) - reserved_chars)
        if is_plain_byte_level
        else None
    )


def _find_safe_split_points(data: np.ndarray, boundary_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer always splits, regardless of context.

    These are the end of an ASCII word, and a space that follows a character known not to be whitespace.
    """
    prev_bytes, current_bytes = data[:-1], data[1:]
    follows_non_whitespace = prev_bytes > ord(" ")
    follows_non_whitespace[1:] &= prev_bytes[:-1] != _SHORT_SPACE_LEAD
    follows_non_whitespace[2:] &= (prev_bytes[:-2] < _LONG_SPACE_LEADS[0]) | (
        prev_bytes[:-2] > _LONG_SPACE_LEADS[1]
    )
    ends_word = (
        _make_byte_mask(string.ascii_letters + string.digits)[prev_bytes]
        & boundary_mask[current_bytes]
    )
    return np.r_[
        False, ends_word | (follows_non_whitespace & (current_bytes == ord(" ")))
    ][: len(data)]


def _make_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])
