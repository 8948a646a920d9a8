"""Vectorized hashing of the words and substrings of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Texts are worked on in blocks of about this many bytes. Arrays take some
#: hundred bytes for each, which every Python worker of an executor holds.
BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def blocks(texts: list[bytes], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of up to ``most`` bytes; a longer text has one of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if texts:
        yield first, len(texts)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    size = 1 << (max(n, BLOCK_BYTES + 2) - 1).bit_length()
    return _all_powers(base, size)[:n]


@cache
def _all_powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


@cache
def _byte_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64)


class Prefixes:
    """Hashes of any substring of a byte string, from sums over its prefixes."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_codes(seed)[data] * _powers(BASE, len(data)), out=self.sums[1:])
        self.shift = _powers(INVERSE, len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def _word_bytes() -> np.ndarray:
    """Lower-case A-Z; 0 for every ASCII byte that is no letter or digit."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)]
    return table


WORD_BYTES = _word_bytes()


def word_shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of ``n`` words: (text, hash, count), sorted.

    Words are runs of letters and digits, A-Z lower-cased. A text of fewer
    words is one shingle of all of them; a text without words has none.
    """
    data = WORD_BYTES[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = np.concatenate(([False], data != 0))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(text_ends, starts, side="right")
    words = Prefixes(data).hashes(starts, ends)
    counts = np.bincount(text, minlength=len(texts))
    size = max(len(words) - n + 1, 0)
    shingles = np.zeros(size, np.uint64)
    for k in range(n):
        shingles = shingles * np.uint64(BASE) + words[k : k + size]
    whole = text[:size] == text[n - 1 :] if size else np.zeros(0, bool)
    of, found = text[:size][whole], shingles[whole]
    few = np.flatnonzero((counts > 0) & (counts < n))
    if len(few):
        first = np.searchsorted(text, few)
        short = np.zeros(len(few), np.uint64)
        for k in range(n - 1):
            more = counts[few] > k
            short[more] = short[more] * np.uint64(BASE) + words[first[more] + k]
        of, found = np.concatenate((of, few)), np.concatenate((found, short))
    found = mixed(found)
    order = np.lexsort((found, of))
    of, found = of[order], found[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (found[1:] != found[:-1])
    at = np.flatnonzero(new)
    return of[at], found[at], np.diff(np.append(at, len(of)))


def _token_bytes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


TOKEN_BYTES = _token_bytes()
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def blank_separated(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of bytes other than ASCII white space, A-Z
    lower-cased, in order."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = np.concatenate(([False], ~BLANK[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    return text, Prefixes(TOKEN_BYTES[data]).hashes(starts, ends)
