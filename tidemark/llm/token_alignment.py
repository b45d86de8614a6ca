"""Alignment of two tokenizers over a corpus, and how usual each document's alignments are.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte, a group ends; a
link is a pair of tokens, one of each, whose bytes overlap.  How often the corpus links two ids
tells which token of one vocabulary stands for which of the other.

Counting links takes most of the work, and most groups are a single token on either side:

1. for every id of the first vocabulary, the id of the second with the same bytes is looked up
   once; groups that hold just these two are counted in a vector as long as the vocabulary;
2. only the links of all other groups are counted as pairs, first within each task, then in a
   shuffle;
3. the documents' links, saved in the first pass, are valued with these counts.  The counts are
   sent to the tasks in slices of at most ``SLICE`` pairs, each adding to the documents' sums, so
   that any number of pairs fits.

The first tokenizer is a byte-level BPE read from the JSON file of the ``tokenizers`` library; it
encodes a space and the text.  The second is a SentencePiece model, which adds the space itself.
Strings of special tokens in a text are plain text.  Null and empty texts, and texts that either
tokenizer doesn't give back byte for byte, have no tokens: all their numbers are 0, and
``groups_sha256`` is empty.  Repeated rows count, and are returned, each on its own.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

BYTE_BPE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How a byte-level BPE splits a text before it merges bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pairs whose counts a task holds at once.
SLICE = 4_000_000
#: Links that a task keeps before it adds them up, and pairs in a saved row.
HELD, ROW = 2_000_000, 65_536

DOCUMENT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
            "count_sum long, groups_sha256 string")
LINKS = "pairs array<long>, times array<long>"


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both tokenizers' files from ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    out = []
    for name in (BYTE_BPE_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            out.append(f.read())
    return out[0], out[1]


def byte_vocabulary(file: bytes) -> dict[bytes, int]:
    """The ordinary tokens of a byte-level BPE file by their bytes.  Such files write printable
    Latin-1 bytes as themselves, and the other bytes in order as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(file)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items()
            if token not in special}


class Aligned(NamedTuple):
    """One text's links as pairs of ids in one number, which of them are exact one-to-one groups,
    and its groups."""

    n_a: int
    n_b: int
    n_groups: int
    pairs: np.ndarray
    exact: np.ndarray
    groups: bytes


class Aligner:
    """Both tokenizers, with the bytes of their tokens and the ids that share them."""

    def __init__(self, byte_bpe: bytes, pieces: bytes) -> None:
        vocabulary = byte_vocabulary(byte_bpe)
        self.a = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        by_bytes = {t: i for i, t in enumerate(self.bytes_b) if self.b.is_byte(i)}
        by_bytes |= {t: i for i, t in enumerate(self.bytes_b) if not self.b.is_byte(i)}
        #: The id of the second vocabulary with the same bytes, or -1.
        self.same = np.array([by_bytes.get(t, -1) for t in self.bytes_a], np.int64)
        self._written = [b"%d%s" % (i, mark) for size, marks in ((len(self.bytes_a), b",|"),
                                                                (len(self.bytes_b), b",;"))
                         for mark in (marks[:1], marks[1:]) for i in range(size)]

    def align(self, text: str | None) -> Aligned | None:
        """The alignment of a text; None if it has no tokens."""
        if not text:
            return None
        data = b" " + text.encode("utf-8", "replace")
        a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        b = np.array(self.b.encode(text), np.int64)
        if (b"".join(map(self.bytes_a.__getitem__, a.tolist())) != data
                or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != data):
            return None
        end_a, end_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # Between two neighbouring token ends lies one token of each side: a link.
        cut = np.union1d(end_a, end_b)
        at_a, at_b = np.searchsorted(end_a, cut), np.searchsorted(end_b, cut)
        closes = (end_a[at_a] == cut) & (end_b[at_b] == cut)
        alone = closes & np.concatenate(([True], closes[:-1]))
        link_a, link_b = a[at_a], b[at_b]
        return Aligned(len(a), len(b), int(closes.sum()), link_a * len(self.bytes_b) + link_b,
                       alone & (self.same[link_a] == link_b),
                       self._groups(a, b, np.searchsorted(cut[closes], np.concatenate((end_a, end_b)))))

    def _groups(self, a: np.ndarray, b: np.ndarray, group: np.ndarray) -> bytes:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group in order."""
        second = np.arange(len(group)) >= len(a)
        order = np.argsort(2 * group + second, kind="stable")
        run = (2 * group + second)[order]
        last = np.append(run[1:] != run[:-1], True)
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        word = np.concatenate((a, b + 2 * n_a))[order] + np.where(second[order], n_b, n_a) * last
        return b"".join(map(self._written.__getitem__, word.tolist()))[:-1]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *parts])))


class _Totals:
    """The links that a task has seen: exact groups in a vector, others as pairs."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner, self.exact = aligner, np.zeros(len(aligner.same), np.int64)
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, found: Aligned) -> None:
        ids = found.pairs[found.exact] // len(self.aligner.bytes_b)
        np.add.at(self.exact, ids, 1)
        rest = found.pairs[~found.exact]
        self.parts.append((rest, np.ones(len(rest), np.int64)))
        self.held += len(rest)

    def sum_up(self) -> None:
        pairs, place = np.unique(np.concatenate([p for p, _ in self.parts]), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, place, np.concatenate([t for _, t in self.parts]))
        self.parts, self.held = [(pairs, times)], len(pairs)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs that aren't exact groups, which are then forgotten."""
        self.sum_up()
        out, self.parts, self.held = self.parts[0], [], 0
        return out

    def take_exact(self) -> tuple[np.ndarray, np.ndarray]:
        ids = np.flatnonzero(self.exact)
        return ids * len(self.aligner.bytes_b) + self.aligner.same[ids], self.exact[ids]


def document_links(documents: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """A row for every document with its links, and rows (``totals``) with each task's sums."""

    def total_rows(pairs: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(pairs), ROW):
            part = [_lists([x[at:at + ROW]]) for x in (pairs, times)]
            none = [pa.nulls(1, pa.int64())] * 7
            yield pa.RecordBatch.from_arrays([*none, pa.nulls(1, pa.string()), *part, pa.array([True])], names)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        totals = _Totals(aligner)
        nothing = Aligned(0, 0, 0, np.empty(0, np.int64), np.empty(0, bool), b"")
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, pairs, times = [], [], []
                for text in part.column("text"):
                    found = aligner.align(text.as_py()) or nothing
                    rows.append((found.n_a, found.n_b, found.n_groups, len(found.pairs), 0, 0,
                                 hashlib.sha256(found.groups).hexdigest() if found.groups else ""))
                    totals.add(found)
                    distinct, n = np.unique(found.pairs, return_counts=True)
                    pairs.append(distinct)
                    times.append(n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, zip(*rows)), _lists(pairs), _lists(times),
                     pa.array([False] * len(rows))], names)
                if totals.held > HELD:
                    totals.sum_up()
                    if totals.held > HELD // 2:
                        yield from total_rows(*totals.take())
        if totals.parts:
            yield from total_rows(*totals.take())
            yield from total_rows(*totals.take_exact())

    schema = f"{DOCUMENT}, {LINKS}, totals boolean"
    names = [c.split()[0] for c in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(link, schema)


def _valued(links: DataFrame, counts: pa.Table) -> DataFrame:
    """``links`` with what the pairs in ``counts`` (pair, n, best) add to the sums."""
    counts = counts.sort_by("pair")
    known, n, best = (counts.column(c).to_numpy() for c in ("pair", "n", "best"))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("pairs").offsets.to_numpy()
            ends = ends - ends[0]
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = np.where(known[at] == pairs, times, 0)
            for column, worth in (("n_best", best[at] * times), ("count_sum", n[at] * times)):
                sums = np.concatenate(([0], np.cumsum(worth)))
                total = batch.column(column).to_numpy() + sums[ends[1:]] - sums[ends[:-1]]
                batch = batch.set_column(batch.schema.get_field_index(column), column, pa.array(total))
            yield batch

    return links.mapInArrow(value, links.schema)


def aligned_documents(documents: DataFrame, files: tuple[bytes, bytes], slice_pairs: int = SLICE
                      ) -> DataFrame:
    """For each document (doc_id, text) its tokens of both kinds, groups and links; how many links
    are their second token's most frequent ones (``n_best``); the sum of the links' counts over
    all documents (``count_sum``); and a digest of the groups."""
    rows = stored(document_links(documents, files), "token-links")
    links = rows.filter("not totals").drop("totals")
    size = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    counts = (rows.filter("totals").select(F.inline(F.arrays_zip("pairs", "times")))
              .groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))
              .withColumn("b", F.col("pair") % size))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))  # as many as the vocabulary has ids
    counts = counts.join(F.broadcast(highest), "b").select(
        "pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    slices = -(-counts.count() // slice_pairs)
    for s in range(slices):
        links = _valued(links, counts.filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == s).toArrow())
        if s + 1 < slices:
            links = stored(links, "valued-links")
    return links.drop("pairs", "times")
