"""Benchmark passages in documents, found by the q-gram lemma.

Texts are compared in lower case with every run of other characters than letters and digits
as one space.  A passage of m characters within e edits of a place in a document shares at
least m + 1 - q * (e + 1) of its q-grams with it, all of them on diagonals (position in the
document minus position in the passage) that lie within e of each other.

1. Each document looks up its q-grams among those of the benchmark and counts the hits in
   overlapping bands of diagonals.
2. Bands that reach the bound are aligned with the passage, within the band only; an edit
   distance of at most e is a leak.

Items longer than ``span`` characters are searched as spans that start a quarter of a span apart, so
that any quotation of one and a quarter spans holds a whole one.  Spans found one after the other are
one leak.  Items shorter than ``min_chars``, for which the lemma has no bound once a character is
wrong, are looked up as exact sequences of words.  The benchmark is collected in blocks of at most
``block_chars`` characters, each broadcast for one pass over the documents.  Null and empty
texts match nothing.  Repeated rows are reported like others; equal results are given once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
_FACTORS = {w: np.uint64(pow(0x9E3779B97F4A7C15, w, 2**64)) for w in (1, 2, 4, 8)}
_TABLE_BITS = 22


@cache
def _folded() -> np.ndarray:
    """For every code point its lower case if it is a letter or digit, else 0."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.array([ord(c.lower()[0]) if c.isalnum() else 0 for c in chars], np.uint64)


def normal(text: str | None) -> np.ndarray:
    """The code points of the text as it is compared."""
    chars = _folded()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    word = chars > 0
    keep = word.copy()
    keep[1:] |= word[:-1]
    if len(keep):
        keep[-1] = word[-1]
    chars = chars[keep]
    chars[chars == 0] = 32
    return chars[:-1] if len(chars) and chars[-1] == 32 else chars


def _string(chars: np.ndarray) -> str:
    return chars.astype("<u4").tobytes().decode("utf-32-le", "replace")


def qgrams(chars: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each position on."""
    if len(chars) < Q:
        return np.empty(0, np.uint64)
    two = chars[:-1] + chars[1:] * _FACTORS[1]
    four = two[:-2] + two[2:] * _FACTORS[2]
    h = four[:-8] + four[4:-4] * _FACTORS[4] + four[8:] * _FACTORS[8]
    return h ^ (h >> np.uint64(29))


class Passage(NamedTuple):
    item_id: int
    start: int
    chars: np.ndarray
    edits: int


class Index(NamedTuple):
    """The q-grams of a block of passages: sorted hashes with their passage and position."""
    passages: list[Passage]
    edits: np.ndarray
    length: np.ndarray
    hashes: np.ndarray
    passage: np.ndarray
    at: np.ndarray
    present: np.ndarray
    #: Item ids by the text of short items, and the numbers of words of these by their first word.
    short: dict[str, list[int]]
    counts: dict[str, set[int]]


def build_index(items: list[tuple[int, str]], edit_rate: float, span: int,
                min_chars: int) -> Index:
    passages, short, counts = [], {}, {}
    for item_id, text in items:
        chars = normal(text)
        if len(chars) < max(min_chars, Q):
            words = _string(chars).split()
            if words:
                short.setdefault(" ".join(words), []).append(item_id)
                counts.setdefault(words[0], set()).add(len(words))
            continue
        last = max(0, len(chars) - span)
        for start in sorted({*range(0, last, span // 4), last}):
            part = chars[start:start + span]
            passages.append(Passage(item_id, start, part, int(len(part) * edit_rate)))
    grams = [qgrams(p.chars) for p in passages] or [np.empty(0, np.uint64)]
    hashes = np.concatenate(grams)
    order = np.argsort(hashes, kind="stable")
    present = np.zeros(1 << _TABLE_BITS, bool)
    present[hashes >> np.uint64(64 - _TABLE_BITS)] = True
    return Index(passages, np.array([p.edits for p in passages], np.int64),
                 np.array([len(p.chars) for p in passages], np.int64), hashes[order],
                 np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order],
                 np.concatenate([np.arange(len(g)) for g in grams])[order], present,
                 short, counts)


def banded_distance(passage: np.ndarray, text: np.ndarray, low: int, high: int
                    ) -> tuple[int, int]:
    """The least edit distance of the whole passage to a part of the text on diagonals low
    to high, and the position in the text where that part ends."""
    width, far = high - low + 1, len(passage) + 1
    column = np.arange(width)
    start = low + column
    cost = np.where((start >= 0) & (start <= len(text)), 0, far)
    padded = np.full(width + len(passage) + 1, 2**32, np.uint64)
    lo, hi = max(0, low), min(len(text), low + len(padded))
    if hi > lo:
        padded[lo - low:hi - low] = text[lo:hi]
    for i, c in enumerate(passage):
        step = cost + (padded[i:i + width] != c)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - column) + column
        cost[(start + i + 1 < 0) | (start + i + 1 > len(text))] = far
    best = int(cost.argmin())
    return int(cost[best]), int(start[best] + len(passage))


def _short_items(chars: np.ndarray, index: Index) -> list[tuple[int, int, int, int]]:
    """The short items in a text, each where it stands first."""
    if not index.short:
        return []
    words, ends, out = _string(chars).split(" "), [], {}
    for w in words:
        ends.append((ends[-1] + 1 if ends else 0) + len(w))
    for i, w in enumerate(words):
        for n in index.counts.get(w, ()):
            if i + n <= len(words):
                for item_id in index.short.get(" ".join(words[i:i + n]), ()):
                    out.setdefault(item_id, (item_id, 0, 0, ends[i + n - 1]))
    return list(out.values())


def _joined(spans: dict[int, tuple[int, int]], chars: np.ndarray, index: Index
            ) -> list[tuple[int, int, int, int]]:
    """The leaks that the found spans (passage: edits, end) make up, with the edits of each."""
    runs: list[list[int]] = []
    shift = {p: end - index.passages[p].start - len(index.passages[p].chars) for p, (_, end) in spans.items()}
    for p in sorted(spans):
        last = runs[-1][-1] if runs else -2
        if (last == p - 1 and index.passages[p].start > index.passages[last].start
                and abs(shift[p] - shift[last]) <= index.passages[p].edits + index.passages[last].edits):
            runs[-1].append(p)
        else:
            runs.append([p])
    out = []
    for run in runs:
        first, (edits, end) = index.passages[run[0]], spans[run[-1]]
        shifts = [shift[p] for p in run]
        if len(run) > 1 and (any(spans[p][0] for p in run) or min(shifts) < max(shifts)):
            parts = [index.passages[p].chars[:after.start - index.passages[p].start]
                     for p, after in zip(run, (index.passages[p] for p in run[1:]))]
            whole = np.concatenate([*parts, index.passages[run[-1]].chars])
            edits, end = banded_distance(whole, chars, first.start + min(shifts) - first.edits,
                                         first.start + max(shifts) + first.edits)
        out.append((first.item_id, first.start, edits, end))
    return out


def find(text: str | None, index: Index) -> list[tuple[int, int, int, int]]:
    """(item_id, start in the item, edits, end in the compared text) of the leaks in a text."""
    chars = normal(text)
    return _short_items(chars, index) + _joined(_spans(chars, index), chars, index)


def _spans(chars: np.ndarray, index: Index) -> dict[int, tuple[int, int]]:
    """The edits and the end in the text of each passage that is found."""
    grams = qgrams(chars)
    spots = np.flatnonzero(index.present[grams >> np.uint64(64 - _TABLE_BITS)])
    first = np.searchsorted(index.hashes, grams[spots], "left")
    count = np.searchsorted(index.hashes, grams[spots], "right") - first
    if not count.sum():
        return {}
    hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    passage, diagonal = index.passage[hit], np.repeat(spots, count) - index.at[hit]
    edits, length = index.edits, index.length
    # Bands are 2e + 1 wide and start every e + 1 diagonals: any e + 1 in a row fall in one.
    step = edits[passage] + 1
    band = (diagonal + length[passage]) // step
    keys = np.concatenate((passage * 2**34 + band, passage * 2**34 + np.maximum(band - 1, 0)))
    # A q-gram of the passage counts once in a band, however often the text repeats it.
    once = np.unique(keys * 2**10 + np.tile(index.at[hit], 2)) >> 10
    found, hits = np.unique(once, return_counts=True)
    which = found >> 34
    bound = np.maximum(1, length[which] + 1 - Q * (edits[which] + 1))
    out: dict[int, tuple[int, int]] = {}
    for key, p in zip(found[hits >= bound], which[hits >= bound]):
        known = index.passages[p]
        exact = [int(x) for x in diagonal[(passage == p) & (index.at[hit] == 0)]
                 if np.array_equal(chars[x:x + len(known.chars)], known.chars)]
        if exact:
            out[int(p)] = (0, exact[0] + len(known.chars))
            continue
        low = int(key & (2**34 - 1)) * (known.edits + 1) - len(known.chars)
        distance, end = banded_distance(known.chars, chars, low - known.edits,
                                        low + 3 * known.edits + 1)
        if distance <= known.edits:
            out[int(p)] = min(out.get(int(p), (distance, end)), (distance, end))
    return out


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    held, size = [], 0
    for r in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        held.append((r["item_id"], r["text"]))
        size += len(r["text"])
        if size >= block_chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05,
                    span: int = 100, min_chars: int = 2 * Q, block_chars: int = 4_000_000
                    ) -> DataFrame:
    """A row (doc_id, item_id, item_start, edits, text_end, text_key) per document and
    passage of the benchmark (item_id, text) that it holds; text_key is the text's hash."""
    if not 0 <= edit_rate < 1 / Q or not Q <= span <= 1024:
        raise ValueError(f"needs an edit rate below 1/{Q} and spans of {Q} to 1024 characters")
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = ("doc_id long, item_id long, item_start long, edits long, text_end long, "
              "text_key long")

    def scan(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = build_index(shared.value, edit_rate, span, min_chars)
            for batch in batches:
                rows = [(doc_id, *leak, key) for doc_id, key, text in zip(
                    *(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text")))
                    for leak in find(text, index)]
                columns = list(zip(*rows)) or [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "item_id", "item_start", "edits", "text_end", "text_key"])

        return texts.mapInArrow(leaks, schema)

    found = [scan(items) for items in _blocks(benchmark, block_chars)]
    return (reduce(DataFrame.union, found) if found
            else spark.createDataFrame([], schema)).distinct()
