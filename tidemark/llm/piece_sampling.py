"""SentencePiece encodings drawn without replacement, and their decoding.

A text's segmentations into pieces form a lattice; a piece of rank r in the model weighs
1 / (r + 2), and a segmentation is as probable as the product of its pieces' weights, after
scaling.  The k segmentations are those with the largest log-probability plus Gumbel noise,
which is a draw of k without replacement.  They are found by A-star search over sets of
segmentations: the largest noisy value in a set is itself a Gumbel variable around the log of
the set's mass, so it can be drawn before the set is opened, and bounds it exactly.  Opening
the best set gives its best segmentation and splits off, at every step of it, the set that
turns elsewhere.

``inclusion`` is the chance that a segmentation is among the k, given the best value left
out; log_prob and inclusion together weigh unbiased estimates.  The noise depends on the row's
key, ``seed`` and the place in the text only, so that a task that runs again repeats its rows.

Pieces never span a word border, so equal words share one lattice.  Characters outside the
vocabulary become byte pieces.  A text with fewer than k segmentations gives all of them;
null and empty texts give one, without pieces.  Repeated rows give equal results, and other
columns are ignored.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import mixed

MODEL_FILE = "piece_bpe_32k.model"
#: Characters segmented at once, but for longer texts.
PART_CHARS = 1_000_000
#: Sets that hold less than exp(-NEGLIGIBLE) of the mass are opened only when no others are left.
NEGLIGIBLE = 50.0
_UNIT = re.compile(r"▁*[^▁\n]+|▁+|\n")
_CHAR_BITS = 21
_SLOT_BITS = 20
_SPREAD, _LOW_BITS = 0x1E3779B97F4A7C15, (1 << 62) - 1


def model_bytes(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A SentencePiece model from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Vocabulary:
    """The pieces of a model as a trie in sorted arrays."""

    def __init__(self, model: bytes) -> None:
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = {int(p.id_to_piece(i)[3:5], 16): i for i in range(len(p)) if p.is_byte(i)}
        nodes: dict[tuple[int, int], int] = {}
        piece, self.log_weight = [-1], np.zeros(len(p))
        for i in range(len(p)):
            text = p.id_to_piece(i)
            self.log_weight[i] = -np.log(2 - p.get_score(i))
            if p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i):
                continue
            if "▁" in text.lstrip("▁") or "\n" in text:
                raise ValueError(f"a piece spans words: {text!r}")
            at = 0
            for c in text:
                at = nodes.setdefault((at, ord(c)), len(piece))
                if at == len(piece):
                    piece.append(-1)
            piece[at] = i
        keys = np.array([(a << _CHAR_BITS) | c for a, c in nodes], np.int64)
        order = np.argsort(keys)
        self.keys, self.next = keys[order], np.array(list(nodes.values()))[order]
        self.piece = np.array(piece)
        # Most keys are alone in their slot of a hash table; the others are searched for.
        slot, size = np.unique(self._slot(self.keys), return_counts=True)
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(self.keys))
        self.slots[slot[size > 1]] = -1
        # Byte pieces stand for characters without a piece, which are the least likely.
        self.log_weight[list(self.bytes.values())] = self.log_weight.min()
        self.ascii = np.array([self.bytes.get(b, p.unk_id()) for b in range(128)])

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD & _LOW_BITS) >> (62 - _SLOT_BITS)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where in ``self.keys`` each key is, if it is there."""
        place = self.slots[self._slot(keys)]
        shared = np.flatnonzero(place < 0)
        place[shared] = np.minimum(np.searchsorted(self.keys, keys[shared]), len(self.keys) - 1)
        return place

    def spelled(self, chars: np.ndarray) -> np.ndarray:
        """The byte pieces of characters that need one, -1 - code point of the others."""
        return np.where(chars < 128, self.ascii[np.minimum(chars, 127)], -1 - chars)


@cache
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattice(NamedTuple):
    """The segmentations of distinct units: edges sorted by the node that they leave.

    Nodes are places in units, those nearest to the end of their unit first; the first ones are
    the ends.  ``first`` is the first node of each unit, ``edges`` the first edge of each node.
    ``piece`` is a piece's id, or -1 - code point where a character needs several bytes.
    ``up_to`` adds up the shares of a node's edges."""
    first: np.ndarray
    edges: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    final: np.ndarray
    share: np.ndarray
    log_share: np.ndarray
    up_to: np.ndarray
    #: The share of a node's other edges.
    spare: np.ndarray


def lattice(units: list[str], known: Vocabulary) -> Lattice:
    lengths = np.fromiter(map(len, units), np.int64, len(units))
    # With long units first, the units that reach a distance from their end are the first ones,
    # so that a node is level[distance] + row.
    order = np.argsort(-lengths, kind="stable")
    row_of = np.empty_like(order)
    row_of[order] = np.arange(len(order))
    reach = len(units) - np.cumsum(np.bincount(lengths, minlength=1))
    reach = np.concatenate(([len(units)], reach[:-1]))
    level = np.concatenate(([0], np.cumsum(reach)))
    far = np.repeat(np.arange(len(reach)), reach)
    row = np.arange(len(far)) - level[far]
    text = "".join(sorted(units, key=len, reverse=True)).encode("utf-32-le", "replace")
    chars = np.zeros(len(far), np.int64)
    inner = np.arange(len(units), len(far))
    chars[inner] = np.frombuffer(text, np.uint32)[np.cumsum(lengths[order])[row[inner]] - far[inner]]

    degree = np.zeros(len(far), np.int64)
    at, ahead, state, found = inner, inner, np.zeros(len(inner), np.int64), []
    for width in range(1, len(reach)):
        key = (state << _CHAR_BITS) | chars[ahead]
        place = known.places(key)
        hit = np.flatnonzero(known.keys[place] == key)
        at, state = at[hit], known.next[place[hit]]
        ahead = level[far[at] - width] + row[at]
        piece = known.piece[state]
        whole = np.flatnonzero(piece >= 0)
        found.append((at[whole], ahead[whole], piece[whole]))
        degree[at[whole]] += 1
        if width == 1:
            alone = inner[degree[inner] == 0]
            found.insert(0, (alone, level[far[alone] - 1] + row[alone], known.spelled(chars[alone])))
        longer = np.searchsorted(at, level[width + 1])
        at, ahead, state = at[longer:], ahead[longer:], state[longer:]
        if not len(at):
            break
    if found:
        degree[found[0][0]] += 1
    edges = np.concatenate(([0], np.cumsum(degree)))
    target, piece = np.empty(edges[-1], np.int64), np.empty(edges[-1], np.int64)
    # Longer pieces first: they are the likelier ones, which a walk then meets at once.
    free = edges[:-1].copy()
    for start, end, ids in reversed(found):
        slot = free[start]
        free[start] += 1
        target[slot], piece[slot] = end, ids
    weight = np.where(piece >= 0, known.log_weight[np.maximum(piece, 0)], known.log_weight.min())

    # Log mass from each node to the end of its unit.
    mass = np.zeros(len(far))
    share, log_share = np.empty(len(piece)), np.empty(len(piece))
    for lo, hi in zip(level[1:-1], level[2:]):
        own, size = slice(edges[lo], edges[hi]), degree[lo:hi]
        starts = edges[lo:hi] - edges[lo]
        value = weight[own] + mass[target[own]]
        top = np.maximum.reduceat(value, starts)
        part = np.exp(value - np.repeat(top, size))
        total = np.add.reduceat(part, starts)
        mass[lo:hi] = top + np.log(total)
        share[own] = part / np.repeat(total, size)
        log_share[own] = value - np.repeat(mass[lo:hi], size)
    np.minimum(log_share, 0, out=log_share)
    source = np.repeat(np.arange(len(far)), degree)
    total = np.concatenate(([0.0], np.cumsum(share)))
    up_to = total[1:] - np.repeat(total[edges[:-1]], degree)
    up_to[edges[1:][degree > 0] - 1] = 1
    # Beside an edge that all but fills its node, 1 - share is too coarse: the others are added up.
    spare, full = 1 - share, share > 1 - 1e-6
    if len(inner):
        others = np.add.reduceat(np.where(full, 0, share), edges[inner])
        spare[full] = others[source[full] - len(units)]
    return Lattice(level[lengths] + row_of, edges, source, target, piece, target < len(units),
                   share, log_share, up_to, spare)


def _uniform(key: np.ndarray | int, *parts: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on whole numbers only."""
    h = np.atleast_1d(np.asarray(key)).astype(np.uint64)
    for p in parts:
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + np.asarray(p).astype(np.uint64) + np.uint64(1))
    u = (h >> np.uint64(12)).astype(np.float64)
    u += 0.5
    u /= 2**52
    return u


def _chosen(g: Lattice, node: np.ndarray, u: np.ndarray) -> np.ndarray:
    """An edge of each node, by its share."""
    edge = g.edges[node]
    later = np.flatnonzero(g.up_to[edge] < u)
    while len(later):
        edge[later] += 1
        later = later[g.up_to[edge[later]] < u[later]]
    return edge


def walk(g: Lattice, unit: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random segmentation of each token (``unit`` is its lattice): the edges in order,
    and where each token's edges start."""
    node, token = g.first[unit], np.arange(len(unit))
    steps, length = [], np.zeros(len(unit) + 1, np.int64)
    while len(token):
        edge = _chosen(g, node, _uniform(key[token], len(steps)))
        steps.append((token, edge))
        length[token + 1] += 1
        more = ~g.final[edge]
        node, token = g.target[edge[more]], token[more]
    starts = np.cumsum(length)
    edges = np.empty(starts[-1], np.int64)
    for step, (token, edge) in enumerate(steps):
        edges[starts[token] + step] = edge
    return edges, starts


class _Path:
    """A drawn segmentation: its edges, noisy value, and the best noisy value of the set that
    turns off at each step (-inf where another path has that set)."""

    def __init__(self, g: Lattice, edges: np.ndarray, value: float, turn: int,
                 barred: list[int], key: int, negligible: float) -> None:
        self.edges, self.turn, self.barred = edges, turn, barred
        log = g.log_share[edges]
        before = np.cumsum(log) - log
        self.log_prob = float(log.sum())
        stop = max(turn + 1, int(np.searchsorted(-before, negligible)))
        self.cut = stop < len(edges)
        other = g.spare[edges[turn:stop]]
        if barred:
            node = g.source[edges[turn]]
            left = g.share[g.edges[node]:g.edges[node + 1]].copy()
            left[np.array([*barred, edges[turn]]) - g.edges[node]] = 0
            other[0] = left.sum()
        open_ = other > 0
        rest = before[turn:stop] + np.log(np.where(open_, other, 1))
        noise = -np.log(_uniform(key, np.arange(turn, turn + len(rest))))
        best = rest - np.log(np.exp(rest - value) + noise)
        self.best = np.full(turn + len(rest) + 1, -np.inf)
        self.best[turn:turn + len(rest)] = np.where(open_, best, -np.inf)


def draw(g: Lattice, walks: list[tuple[np.ndarray, np.ndarray]], lo: int, hi: int, key: int,
         k: int, negligible: float = NEGLIGIBLE) -> list[tuple[np.ndarray, float, float]]:
    """Up to k segmentations (edges, log_prob, inclusion) of the text of tokens lo to hi."""
    edges, starts = walks[0]
    value = float(-np.log(-np.log(_uniform(key, -1)))[0])
    paths = [_Path(g, edges[starts[lo]:starts[hi]], value, 0, [], key, negligible)]
    while True:
        tops = [(float(p.best.max(initial=-np.inf)), i) for i, p in enumerate(paths)]
        value, i = max(tops, key=lambda t: t[0])
        if len(paths) == k or value == -np.inf:
            break
        parent = paths[i]
        turn = int(parent.best.argmax())
        parent.best[turn] = -np.inf
        barred = [int(parent.edges[turn]), *(parent.barred if turn == parent.turn else [])]
        node = int(g.source[barred[0]])
        first, last = g.edges[node:node + 2]
        odds = g.share[first:last].copy()
        odds[np.array(barred) - first] = 0
        u = _uniform(key, len(paths), np.arange(turn, turn + 1))
        total = np.cumsum(odds)
        edge = first + int(np.searchsorted(total, u[0] * total[-1], "right"))
        own, step = [edge], 0
        while not g.final[own[-1]]:
            step += 1
            u = _uniform(key, len(paths), turn, step)
            own.append(int(_chosen(g, g.target[own[-1:]], u)[0]))
        passed = int(g.final[parent.edges[:turn]].sum())
        edges, starts = walks[len(paths)]
        later = edges[starts[lo + passed + 1]:starts[hi]]
        paths.append(_Path(g, np.concatenate((parent.edges[:turn], own, later)), value, turn,
                           barred, key + len(paths), negligible))
    if len(paths) < k and any(p.cut for p in paths):
        return draw(g, walks, lo, hi, key, k, math.inf)  # only negligible ones are left
    return [(p.edges, p.log_prob, _log_inclusion(p.log_prob - value)) for p in paths]


def _log_inclusion(x: float) -> float:
    """The log of the chance that a Gumbel variable around x is above 0."""
    return x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 700.0)))))


def _ids(g: Lattice, edges: np.ndarray, known: Vocabulary) -> np.ndarray:
    """Piece ids, characters without a piece as their UTF-8 bytes."""
    piece = g.piece[edges]
    odd = np.flatnonzero(piece < 0)
    if not len(odd):
        return piece
    spelled = {int(c): [known.bytes[b] for b in chr(-1 - c).encode("utf-8", "replace")]
               if known.bytes else [known.processor.unk_id()] for c in np.unique(piece[odd])}
    if all(len(x) == 1 for x in spelled.values()):
        piece[odd] = [spelled[int(c)][0] for c in piece[odd]]
        return piece
    parts, at = [], 0
    for i in odd:
        parts += [piece[at:i], spelled[int(piece[i])]]
        at = i + 1
    return np.concatenate([*parts, piece[at:]]).astype(np.int64)


def sample(texts: list[str], keys: list[int], k: int, known: Vocabulary
           ) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text up to k encodings (ids, log_prob, log_inclusion)."""
    words = [_UNIT.findall(known.processor.normalize(text)) for text in texts]
    length = np.fromiter(map(len, words), np.int64, len(words))
    bounds = np.concatenate(([0], np.cumsum(length)))
    units = list(dict.fromkeys(chain.from_iterable(words)))
    number = dict(zip(units, range(len(units))))
    unit = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, bounds[-1])
    g = lattice(units, known)
    place = np.arange(len(unit)) - np.repeat(bounds[:-1], length)
    key = np.repeat(np.array(keys, np.uint64), length)
    walks = [walk(g, unit, mixed(key + mixed(place.astype(np.uint64) * np.uint64(k) + np.uint64(j))))
             for j in range(k)]
    for lo, hi, row in zip(bounds[:-1], bounds[1:], keys):
        yield [(_ids(g, edges, known), p, q) for edges, p, q in draw(g, walks, lo, hi, row, k)]


def _parts(texts: list[str]) -> Iterator[slice]:
    """Slices of up to PART_CHARS characters, of one text at least."""
    lo = size = 0
    for hi, text in enumerate(texts):
        if size and size + len(text) > PART_CHARS:
            yield slice(lo, hi)
            lo, size = hi, 0
        size += len(text)
    yield slice(lo, len(texts))


def sample_pieces(documents: DataFrame, model: bytes, k: int = 2, seed: int = 0) -> DataFrame:
    """Up to k rows per document: doc_id, sample (from 1), pieces (ids), log_prob and
    log_inclusion."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1).alias("key"))
    names = ["doc_id", "sample", "pieces", "log_prob", "log_inclusion"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(shared.value)
        for batch in batches:
            doc_ids, texts, keys = (batch.column(c).to_pylist() for c in ("doc_id", "text", "key"))
            for part in _parts(texts):
                out = [(doc_id, i + 1, *x)
                       for doc_id, found in zip(doc_ids[part], sample(texts[part], keys[part], k, known))
                       for i, x in enumerate(found)]
                if not out:
                    continue
                ids, rank, pieces, log_prob, inclusion = zip(*out)
                offsets = np.cumsum([0, *map(len, pieces)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(rank, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                              pa.array(np.concatenate(pieces).astype(np.int32))),
                     pa.array(log_prob), pa.array(inclusion)], names)

    return rows.mapInArrow(encode, "doc_id long, sample int, pieces array<int>, log_prob double, "
                                   "log_inclusion double")


def decoded(pieces: str | Column, model: bytes) -> Column:
    """The text of each list of piece ids."""

    @F.pandas_udf("string")
    def decode(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = vocabulary(model).processor
        for part in lists:
            yield pd.Series([None if x is None else processor.decode(list(map(int, x)))
                             for x in part], dtype=object)

    return decode(pieces)
