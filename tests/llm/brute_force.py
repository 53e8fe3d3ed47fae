"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import defaultdict
from collections.abc import Iterable

import xxhash

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_close_pairs(keys: Iterable[int], max_distance: int) -> list[tuple[int, int]]:
    keys = set(keys)
    return [
        (a, b)
        for a in keys
        for b in keys
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def find_phrase_spans(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    """Return the start and earliest end of each in-order match of ``phrase`` with at most ``slop`` extra words."""
    spans = []
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for position, word in enumerate(
            words[start : start + len(phrase) + slop], start
        ):
            if word == remaining[0]:
                remaining.pop(0)
            if not remaining:
                spans.append((start, position + 1))
                break
    return spans
