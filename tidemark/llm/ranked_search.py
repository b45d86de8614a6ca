"""Ranked lexical search turned round: documents stream through an index of the searches.

There are few searched items and many documents, so the inverted index is built over the
terms of the items, in blocks of bounded size.  For each block

1. every document is reduced to its length and its counts of the block's terms, as a table;
2. that table gives the corpus statistics;
3. it then streams through the index: each document is scored for all items at once, and each
   task keeps a heap of the best documents of every item;
4. the heaps are merged, first in buckets and then per item.

A score is a sum of whole numbers, so it doesn't depend on the order of the work: a term adds
its weight, ``floor(1000 * ln((2N + 2) / (2df + 1)))``, times a saturated count that shrinks
with the length of the document.

Terms are runs of ASCII letters, digits and characters outside ASCII; only A-Z are lower-cased.
Null and empty texts have no terms and are never found; items without a known term find nothing.
Equal scores go to the smaller ``doc_id``, null last.  Repeated documents are found each on its
own; repeated items are searched once, and two texts with one ``item_id`` each have their ranks.
Other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

#: Characters of item text that one index holds, about.
BLOCK_CHARS = 4_000_000
#: Buckets in which an item's heaps are merged first.
BUCKETS = 64

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms_of(text: str | None) -> Counter[bytes]:
    """How often a text holds each of its terms."""
    return Counter(_TERM.findall((text or "").encode("utf-8", "replace").lower()))


class Index(NamedTuple):
    """Items by term: those of term t, with its count in each, lie between starts t and t + 1."""

    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray


def index_of(texts: list[str | None]) -> Index:
    postings: dict[bytes, list[tuple[int, int]]] = {}
    for i, text in enumerate(texts):
        for term, n in terms_of(text).items():
            postings.setdefault(term, []).append((i, n))
    sizes = [len(p) for p in postings.values()]
    flat = np.array([x for p in postings.values() for x in p], np.int64).reshape(-1, 2)
    return Index({t: i for i, t in enumerate(postings)}, np.cumsum([0, *sizes]), flat[:, 0], flat[:, 1])


def term_counts(documents: DataFrame, index: Index) -> DataFrame:
    """(doc_id, n, terms, times) of every document with terms: its length and its counts of the
    terms of the index."""
    known = index.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [terms_of(t.as_py()) for t in batch.column("text")]
            found = [[(known[t], n) for t, n in c.items() if t in known] for c in counts]
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([c.total() for c in counts], pa.int64()),
                 pa.array([[t for t, _ in f] for f in found], pa.list_(pa.int32())),
                 pa.array([[n for _, n in f] for f in found], pa.list_(pa.int32()))],
                ["doc_id", "n", "terms", "times"])
            yield out.filter(pa.array([bool(c) for c in counts], pa.bool_()))

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


def _scores(index: Index, weights: np.ndarray, terms: np.ndarray, times: np.ndarray, m: int,
            n_items: int) -> np.ndarray:
    """The score of one document for every item."""
    worth = weights[terms] * (10**9 * times // (1000 * times + 12 * m))
    first, size = index.starts[terms], index.starts[terms + 1] - index.starts[terms]
    at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    score = np.zeros(n_items, np.int64)
    np.add.at(score, index.items[at], np.repeat(worth, size) * index.times[at])
    return score


def _best_of_block(documents: DataFrame, items: list[Row], k: int) -> DataFrame:
    """(item, doc_id, score): each task's k best documents for each item, told by its place."""
    index = index_of([r["text"] for r in items])
    counts = stored(term_counts(documents, index), "term-counts")
    size = counts.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(index.terms), np.int64)
    for r in held:
        weights[r["term"]] = math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * r["count"] + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple]] = [[] for _ in items]
        least = np.ones(len(items), np.int64)
        for batch in batches:
            ends = batch.column("terms").offsets.to_numpy()
            ends = ends - ends[0]
            terms = batch.column("terms").flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("n").to_pylist(), ends, ends[1:])
            for doc_id, n, lo, hi in rows:
                m = 75 + 25 * n * size["docs"] // size["terms"]
                score = _scores(index, weights, terms[lo:hi], times[lo:hi], m, len(items))
                for i in np.flatnonzero(score >= least).tolist():
                    entry = (int(score[i]), doc_id is not None, -(doc_id or 0))
                    if len(heaps[i]) < k:
                        heapq.heappush(heaps[i], entry)
                    else:
                        heapq.heappushpop(heaps[i], entry)
                    if len(heaps[i]) == k:
                        least[i] = heaps[i][0][0]
        found = [(i, -d if known else None, s) for i, heap in enumerate(heaps) for s, known, d in heap]
        columns = zip(*found) if found else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

    return counts.mapInArrow(search, "item int, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The k documents (doc_id, text) that score highest for each item (item_id, text):
    item_id, rank, doc_id, score.  Documents that score 0 are left out."""
    spark = documents.sparkSession
    asked = stored(items.select("item_id", "text").distinct().withColumn(
        "item_key", F.xxhash64("item_id", "text")), "searched-items")
    chars = asked.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    found = []
    for b in range(blocks):
        block = asked.filter(F.pmod("item_key", F.lit(blocks)) == b).collect()
        names = spark.createDataFrame([(i, r["item_id"], r["item_key"]) for i, r in enumerate(block)],
                                      f"item int, item_id {items.schema['item_id'].dataType.simpleString()}, "
                                      "item_key long")
        found.append(_best_of_block(documents, block, k).join(F.broadcast(names), "item").drop("item"))
    best = reduce(DataFrame.union, found)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    for keys in (["item_id", "item_key", bucket], ["item_id", "item_key"]):
        rank = F.row_number().over(W.partitionBy(*keys).orderBy(*order))
        best = best.withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
