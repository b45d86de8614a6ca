"""Helpers shared by the operators: intermediate tables, grouped streams, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.sinks import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: later steps start from
    the files, so a lost executor costs its own tasks only, and joins see a plain scan."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole key groups from a partition sorted by integer ``keys``.

    One table may hold many groups; a group is never cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        if held:
            change[0] = any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, cols))
        starts = np.flatnonzero(change)
        if not len(starts):
            held.append(batch)
            continue
        last = int(starts[-1])
        if held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row offsets of the key groups of a table sorted by ``keys``, with the end."""
    change = np.zeros(table.num_rows + 1, bool)
    change[[0, -1]] = True
    for k in keys:
        c = table.column(k).to_numpy()
        change[1:-1] |= c[1:] != c[:-1]
    return np.flatnonzero(change)


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of ``edges`` (a long, b long): one row (node, root) per node,
    root being the smallest node of its component.

    Each round takes the smallest label among a node's neighbours and then the label of
    that label, so chains shorten by half; no component is gathered in one place."""
    both = stored(edges.select("a", "b").union(edges.select(F.col("b").alias("a"),
                                                            F.col("a").alias("b"))).distinct(),
                  f"{name}-edges")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.col("a")).alias("root")), f"{name}-labels")
    while True:
        heard = (both.join(labels.select(F.col("node").alias("b"), "root"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        nearer = labels.join(heard, "node").select(
            "node", F.col("root").alias("was"), F.least("root", "near").alias("near"))
        far = labels.select(F.col("node").alias("near"), F.col("root").alias("far"))
        step = stored(nearer.join(far, "near").select(
            "node", "was", F.least("near", "far").alias("root")), f"{name}-labels")
        labels = step.select("node", "root")
        if step.filter("root < was").isEmpty():
            return labels
