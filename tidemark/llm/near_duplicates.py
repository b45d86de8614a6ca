"""Near-duplicate documents by HyperMinHash registers and exact confirmation.

A document is its set of distinct word shingles (``shingles`` hashes them).  Per hash
function it keeps a register: the leading-zero count of the smallest hash and the
``MANTISSA_BITS`` bits behind its first one.  Two sets agree in a register with a
probability of their Jaccard similarity, plus a small chance of unequal minima that share a
register, which ``estimate`` takes off.

1. Documents with equal sets become one *class*, so copies cost nothing further.
2. Registers are banded; classes that share a band meet in a bucket.  There, estimates well
   below the threshold are set aside and the rest joins classes into *families*.
3. The full shingle sets of each family are compared exactly, and the confirmed links give
   the components.

A pair at similarity 0.8 misses all 32 bands of 4 registers with a probability of 5e-8.
Buckets and families of any size are dealt out in pairs of blocks, so that a task holds at
most two blocks; nothing is capped.  Only links that span a component leave a task.

Null, empty and blank texts have an empty set and are alone in their component.  Repeated
rows count as copies.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import mixed, word_hashes
from tidemark.llm.shared import components, group_bounds, key_groups, stored

#: Bytes of a word: all but the space and the characters 9 to 13.
SPACED = ~np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
BANDS, BAND_ROWS = 32, 4
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
#: Standard errors of the estimate by which a pair may fall short and still be compared exactly.
SLACK = 5.0
#: Most classes of a block; a task compares two blocks.
BLOCK = 512

_rng = np.random.default_rng(20)
_XOR = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_ODD = _rng.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACE = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of ``text``; of the whole
    sequence if it has fewer words; empty without words."""
    w = word_hashes(text or "", SPACED)
    if not len(w):
        return w
    n = min(size, len(w))
    h = np.full(len(w) - n + 1, n, np.uint64)
    for k in range(n):
        h = h + w[k:len(w) - n + 1 + k] * _PLACE[k]
    return np.unique(mixed(h))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a set that is not empty, as 16-bit numbers."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    h = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(h), 4096):
        x = (h[at:at + 4096, None] ^ _XOR) * _ODD
        np.minimum(low, (x ^ (x >> np.uint32(15))).min(axis=0), out=low)
    mantissa, exponent = np.frexp(low.astype(np.float64) + 1)
    zeros = 33 - exponent
    return (zeros * 2**MANTISSA_BITS + (mantissa * 2 - 1) * 2**MANTISSA_BITS).astype(np.uint16)


def estimate(agree: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets of n and m shingles from their share of equal registers.

    Unequal minima fall in one register with a chance of about
    0.72 * n * m / (n + m) ** 2 / 2 ** MANTISSA_BITS."""
    chance = 0.7213 * n * m / (n + m) ** 2 / 2**MANTISSA_BITS
    return (agree - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, regs = [], [], []
        for text in batch.column("text"):
            s = shingles(text.as_py(), size)
            sizes.append(len(s))
            keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
            regs.append(registers(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.binary()), pa.array(regs, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_key", "registers"])


def _forest(near: np.ndarray, nodes: np.ndarray) -> list[tuple[int, int]]:
    """Links (node, first node of its component) that span the components of ``near``."""
    label = np.arange(len(nodes))
    while True:
        new = np.where(near, label[None, :], len(nodes)).min(axis=1)
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return [(int(nodes[i]), int(nodes[j])) for i, j in enumerate(label) if i != j]
        label = new


def _similar(regs: np.ndarray, n: np.ndarray, least: float) -> np.ndarray:
    """Which pairs are estimated at ``least`` or more."""
    agree = np.empty((len(n), len(n)), np.float32)
    for i in range(len(n)):
        agree[i] = (regs == regs[i]).mean(axis=1)
    return estimate(agree, n[:, None], n[None, :]) >= least


def _confirmed(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of full sets have 100 * intersection >= percent * union."""
    n = np.array([len(s) for s in sets])
    both = np.zeros((len(sets), len(sets)))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), n)
    common = count > 1
    place = np.cumsum(common) - 1
    row, column = row[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(common.sum()), 4096):
        lo, hi = np.searchsorted(column, (at, at + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[lo:hi], column[lo:hi] - at] = 1
        both += part @ part.T
    return 100 * both >= percent * (n[:, None] + n[None, :] - both)


_GROUP = ["grp", "i", "j"]


def _links(batches: Iterator[pa.RecordBatch], near) -> Iterator[pa.RecordBatch]:
    for table in key_groups(batches, _GROUP):
        out: list[tuple[int, int]] = []
        nodes = table.column("node").to_numpy()
        bounds = group_bounds(table, _GROUP)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi - lo > 1:
                out += _forest(near(table.slice(lo, hi - lo)), nodes[lo:hi])
        pairs = np.array(out, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _near_by_registers(table: pa.Table, least: float) -> np.ndarray:
    regs = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16)
    return _similar(regs.reshape(-1, REGISTERS), table.column("n_shingles").to_numpy(), least)


def _near_by_sets(table: pa.Table, percent: int) -> np.ndarray:
    return _confirmed([np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()],
                      percent)


def _blocks(members: DataFrame, block: int) -> DataFrame:
    """Adds i and j to rows (grp, size, node, ...): every pair of a group's blocks is a
    unit of work, and each member goes to all units of its block."""
    parts = F.ceil(F.col("size") / block).cast("long")
    own = F.pmod(F.xxhash64("node"), parts)
    return (members.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))


def _linked(members: DataFrame, near) -> DataFrame:
    """Spanning links (a, b) of the similar members of each group of (grp, i, j)."""
    return (members.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "node")
            .mapInArrow(partial(_links, near=near), "a long, b long").distinct())


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py(), size).tobytes() for t in batch.column("text")]
        keep = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep),
                                          pa.array(sets, pa.binary())], [*keep, "hashes"])


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                    block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id that can
    be reached over links of ``percent`` or more), kept (whether that is its own), then
    text_key (hash of the text) and component_key, which stay apart where ids repeat."""
    least = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = stored(texts.mapInArrow(
        partial(_signatures, size=shingle_words),
        "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"),
        "near-duplicates-rows")
    classes = stored(
        rows.filter("set_key is not null").groupBy("set_key", "registers", "n_shingles")
        .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("first"))
        .withColumn("node", F.monotonically_increasing_id()), "near-duplicates-classes")

    bands = classes.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * (2 * BAND_ROWS) + 1,
                                            F.lit(2 * BAND_ROWS))))).alias("grp"))
    shared = bands.groupBy("grp").agg(F.count("*").alias("size")).filter("size > 1")
    met = _blocks(bands.join(shared, "grp"), block).select(*_GROUP, "node")
    families = components(
        _linked(met.join(classes.select("node", "n_shingles", "registers"), "node"),
                partial(_near_by_registers, least=least)), "near-duplicates-families")

    sizes = families.groupBy("root").agg(F.count("*").alias("size"))
    members = _blocks(families.join(sizes, "root").withColumnRenamed("root", "grp"), block)
    wanted = (families.join(classes, "node")
              .select("node", F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key")))
    sets = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
            .dropDuplicates(["node"])
            .select("node", "text")
            .mapInArrow(partial(_full_sets, size=shingle_words), "node long, hashes binary"))
    roots = components(_linked(members.select(*_GROUP, "node").join(sets, "node"),
                               partial(_near_by_sets, percent=percent)), "near-duplicates-links")

    named = (classes.join(roots, "node", "left")
             .select("set_key", "first.doc_id", F.coalesce("root", "node").alias("component_key")))
    smallest = named.groupBy("component_key").agg(F.min("doc_id").alias("component_id"))
    of_set = stored(named.join(smallest, "component_key")
                    .select("set_key", "component_key", "component_id"), "near-duplicates-sets")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (rows.drop("registers").join(of_set, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"),
                    "text_key", "component_key"))
