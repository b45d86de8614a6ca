"""Hashes of all words of a text at once."""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@cache
def _powers_to(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _powers_to(base % 2**64, 1 << max(16, n.bit_length()))[:n]


def word_hashes(text: str, is_word: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``text`` with A-Z lower-cased: the runs of the UTF-8
    bytes that ``is_word`` marks."""
    b = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    b = np.where((b >= 65) & (b <= 90), b + 32, b)
    word = np.concatenate(([False], is_word[b], [False]))
    starts = np.flatnonzero(word[1:] & ~word[:-1])
    ends = np.flatnonzero(word[:-1] & ~word[1:])
    if not len(starts):
        return np.empty(0, np.uint64)
    terms = (b.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(b))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
    return mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), len(b))[starts]
                 + (ends - starts).astype(np.uint64))
