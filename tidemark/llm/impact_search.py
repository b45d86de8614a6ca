"""Exact top-k inner products with an impact-ordered index, score at a time.

Vectors are scaled to whole numbers.  A block of vectors is indexed by postings (vector,
dimension, impact), grouped in segments by the power of two of their impact.  For a block of
queries the segments are added to the scores from the highest impact down.  What the
segments still to come can change is bounded by the norms of query and remainder, so after
each segment a vector is out once its upper bound is below the k-th best lower bound.  When
few vectors remain possible, or no segment is left, these are scored exactly.

Vectors that are null or hold a null or a component that is not finite take no part.  Missing
components of shorter vectors count as 0.  Ties go to the smaller id.  A query never meets
rows of its own id; where an id repeats, the smallest of its vectors is the query, and every
row is a candidate.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.shared import group_bounds, key_groups

SCALE = 256
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
#: Queries scored at once.
STRIPE = 128
#: Share of the vectors that may remain possible for the exact scoring to start.
FEW = 0.02


def quantised(vector: Column) -> Column:
    """floor(SCALE * x) for each component; null for vectors that take no part."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fit, whole)


def segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The postings from the highest impact down, each segment as a matrix that is 0 but for
    them, with the norms of what remains of each vector after it."""
    level = np.frexp(np.abs(vectors))[1]
    rest, out = vectors.copy(), []
    for impact in np.unique(level[vectors != 0])[::-1]:
        part = np.where(level == impact, vectors, 0)
        rest -= part
        out.append((part, np.sqrt((rest**2).sum(axis=1))))
    return out or [(vectors, np.zeros(len(vectors)))]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           k: int) -> np.ndarray:
    """Rows (query id, id, score) of the k best vectors for each query."""
    index, exact, out = segments(vectors.astype(float)), vectors.astype(np.int64), []
    size = np.sqrt((vectors.astype(float)**2).sum(axis=1))
    for at in range(0, len(queries), STRIPE):
        q = queries[at:at + STRIPE].astype(float)
        own = query_ids[at:at + STRIPE, None] == ids
        norm = np.sqrt((q**2).sum(axis=1))[:, None]
        score = np.zeros((len(q), len(ids)))
        for part, rest in index:
            score += q @ part.T
            slack = norm * (rest + 1e-9 * size)
            low = np.where(own, -np.inf, score - slack)
            least = np.partition(low, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
            possible = ~own & (score + slack >= least)
            if possible.mean() <= FEW:
                break
        row, column = np.nonzero(possible)
        for lo in range(0, len(row), 65536):
            r, c = row[lo:lo + 65536], column[lo:lo + 65536]
            score[r, c] = (queries[at + r].astype(np.int64) * exact[c]).sum(axis=1)
        value = score[row, column].astype(np.int64)
        order = np.lexsort((ids[column], -value, row))
        row, column, value = row[order], column[order], value[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < k
        out.append(np.stack([query_ids[at + row[best]], ids[column[best]], value[best]], axis=1))
    return np.concatenate(out) if out else np.empty((0, 3), np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        out[i, :len(v)] = v.values.to_numpy()
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row (vec_id, embedding) that fits ``is_query`` its k best others: query_id,
    rank, vec_id, score."""
    rows = vectors.select("vec_id", quantised(F.col("embedding")).alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter("v is not null")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    parts = -(-sizes["n"] // VECTOR_BLOCK) or 1
    query_parts = -(-sizes["q"] // QUERY_BLOCK) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")

    asked = rows.filter("asks").groupBy("vec_id").agg(F.min("v").alias("v"))
    units = (rows.select(block(parts).alias("i"), every(query_parts).alias("j"), F.lit(0).alias("asks"),
                         "vec_id", "v")
             .union(asked.select(every(parts).alias("i"), block(query_parts), F.lit(1), "vec_id", "v")))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["i", "j"]):
            bounds = group_bounds(table, ["i", "j"])
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                unit = table.slice(lo, hi - lo)
                width = max(map(len, unit.column("v")))
                v, ids = _matrix(unit.column("v"), width), unit.column("vec_id").to_numpy()
                n = int((unit.column("asks").to_numpy() == 0).sum())
                found = search(ids[:n], v[:n], ids[n:], v[n:], k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()],
                                                 ["query_id", "vec_id", "score"])

    found = (units.repartition("i", "j").sortWithinPartitions("i", "j", "asks")
             .mapInArrow(best, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
