"""Exact order statistics per group without gathering a group into one task.

``kth_smallest`` returns, per group, the k-th smallest non-null value.  A group may be
arbitrarily large (one currency can hold a third of all scenarios), so values are never
collected or windowed per group in full:

1. one mergeable aggregate computes, per group, the non-null count and a
   ``percentile_approx`` grid (a bounded sketch, partially aggregated map-side);
2. from the sketch's rank guarantee, two pivots ``lo <= x_k <= hi`` are chosen, and one
   more aggregate counts the values below ``lo`` and histograms the distinct values in
   ``[lo, hi]`` -- a window of about ``2 * (1/grid + 1/accuracy)`` of the group;
3. a running count over that small histogram locates the k-th value exactly.

Groups whose pivots would not bracket the k-th value (only possible if the sketch
missed its bound) are recomputed with an unbounded window, so the result is always exact.

``percentile_of_products`` does the same for values that are products of two tables, which are
too many to be stored: it works them out twice and keeps only those near the percentile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.reshape import join_on_keys
from tidemark.operators.scenarios import deal_tiles

DEFAULT_ACCURACY = 10_000
DEFAULT_GRID = 1_000
# Scenarios that show about where a percentile lies, at most.
PILOT = 10_000


def nearest_rank(p: float | str | Decimal, n: Column) -> Column:
    """``ceil(p * n)`` in exact decimal arithmetic (doubles are off by one for some p)."""
    d = Decimal(str(p))
    scale = max(-d.as_tuple().exponent, 0)
    return F.ceil(F.lit(d).cast(f"decimal(20,{scale})") * n.cast("decimal(20,0)")).cast("bigint")


def _select(df: DataFrame, by: Sequence[str], value: str, k: str, lo: Column | None,
            hi: Column | None) -> DataFrame:
    """k-th value per group given pivots (None = unbounded), and its place ``_tie`` among the
    values equal to it."""
    lo = lo if lo is not None else F.lit(None).cast("double")
    hi = hi if hi is not None else F.lit(None).cast("double")
    v = F.col(value)
    band = (F.when(v.isNull(), F.lit(None))
            .when(F.col("_lo").isNotNull() & (v < F.col("_lo")), F.lit(-1))
            .when(F.col("_hi").isNotNull() & (v > F.col("_hi")), F.lit(1))
            .otherwise(F.lit(0)))
    banded = (df.withColumns({"_lo": lo, "_hi": hi}).withColumn("_band", band)
              .where(F.col("_band").isNotNull())
              .groupBy(*by, "_band", F.when(F.col("_band") == 0, v).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n"), F.max(k).alias("_k")))
    w_group = Window.partitionBy(*by)
    below = F.sum(F.when(F.col("_band") == -1, F.col("_n")).otherwise(0)).over(w_group)
    cands = (banded.withColumn("_below", below).withColumn("_kk", F.max("_k").over(w_group))
             .where(F.col("_band") == 0)
             .withColumn("_need", F.col("_kk") - F.col("_below")))
    w_run = w_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cands = cands.withColumn("_cum", F.sum("_n").over(w_run))
    hit = cands.where((F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_n") < F.col("_need")))
    tie = F.col("_need") - (F.col("_cum") - F.col("_n"))
    return hit.select(*by, F.col("_v").alias(value), tie.alias("_tie"))


def kth_smallest(df: DataFrame, by: Sequence[str], value: str, k: str,
                 accuracy: int = DEFAULT_ACCURACY, grid: int = DEFAULT_GRID,
                 few_groups: bool = False, tie: str | None = None) -> DataFrame:
    """Per group ``by``, the k-th smallest non-null ``value`` where column ``k`` holds the
    (group-constant) rank.  Groups with fewer than k non-null values, or k < 1, are
    absent.  ``df`` is read three times, so pass a materialized frame when it is costly.
    With ``few_groups`` (as many as currencies, not growing with the data) the pivots are
    broadcast, and the values are not shuffled on their group.  A column named ``tie`` tells
    which of the rows with that value is the k-th, from 1."""
    by = list(by)
    fracs = [i / grid for i in range(grid + 1)]
    eps = 1.0 / accuracy
    stats = (df.groupBy(*by)
             .agg(F.count(value).alias("_cnt"), F.max(k).alias("_k"),
                  F.percentile_approx(value, fracs, accuracy).alias("_piv"))
             .where((F.col("_k") >= 1) & (F.col("_k") <= F.col("_cnt"))))
    q = F.col("_k") / F.col("_cnt")
    i_lo = (F.floor((q - F.lit(eps)) * F.lit(grid)) - 1).cast("int")
    i_hi = (F.ceil((q + F.lit(eps)) * F.lit(grid)) + 1).cast("int")
    pivots = stats.select(
        *by, "_cnt",
        F.when(i_lo >= 1, F.element_at("_piv", i_lo + 1)).alias("_plo"),
        F.when(i_hi <= grid - 1, F.element_at("_piv", i_hi + 1)).alias("_phi"))
    bounds = pivots.select(*by, "_plo", "_phi")
    keyed = join_on_keys(df.select(*by, value, k), F.broadcast(bounds) if few_groups else bounds, by)
    first = _select(keyed, by, value, k, F.col("_plo"), F.col("_phi"))
    # Exactness guard: a group without a hit is recomputed with an unbounded window.
    missing = join_on_keys(pivots.select(*by), first.select(*by), by, "left_anti")
    retry_in = join_on_keys(df, F.broadcast(missing) if few_groups else missing, by, "left_semi")
    retry = _select(retry_in, by, value, k, None, None)
    found = first.unionByName(retry)
    return found.withColumnRenamed("_tie", tie) if tie else found.drop("_tie")


def kth_per_measure(df: DataFrame, by: Sequence[str], measures: Sequence[str], k: str,
                    **kw) -> DataFrame:
    """``kth_smallest`` of several measures at once; returns (by..., measure, value)."""
    long = df.unpivot([*by, k], list(measures), "measure", "value")
    return kth_smallest(long, [*by, "measure"], "value", k, **kw)


def rank_from_top(df: DataFrame, by: Sequence[str], value: str, out: str,
                  parts: int = 200) -> DataFrame:
    """``df`` with ``out`` = 1 + the rows of the group ``by`` with a greater ``value``.  The
    distinct values of a group are dealt over about ``parts`` ranges, each ranked on its own
    and moved by the rows above it, so no task sorts a whole group.  For few groups, such as
    currencies; ``df`` is read more than once."""
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    cuts = counts.groupBy(*by).agg(
        F.percentile_approx(value, [i / parts for i in range(1, parts)]).alias("_cuts"))
    dealt = join_on_keys(counts, F.broadcast(cuts), by).withColumn(
        "_part", F.size(F.filter("_cuts", lambda c: c <= F.col(value)))).drop("_cuts")

    def above(w):
        return F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sizes = dealt.groupBy(*by, "_part").agg(F.sum("_n").alias("_n"))
    higher = sizes.select(*by, "_part", above(
        Window.partitionBy(*by).orderBy(F.desc("_part"))).alias("_higher"))
    within = dealt.withColumn("_above", above(Window.partitionBy(*by, "_part").orderBy(F.desc(value))))
    ranks = join_on_keys(within, F.broadcast(higher), [*by, "_part"]).select(
        *by, value, (1 + F.col("_above") + F.col("_higher")).cast("int").alias(out))
    return join_on_keys(df, ranks, [*by, value])


def percentile_of_products(weights: DataFrame, scenarios: DataFrame, key: str, p: float | str | Decimal,
                           pilot: int = PILOT, margin: float = 6.0) -> DataFrame:
    """``weights`` with the number ``n`` of scenarios that have its ``key``, and ``value``, the exact
    nearest-rank ``p`` percentile of the dot products of its ``weights`` with their ``factors``.

    About ``pilot`` scenarios of a key give bounds, ``margin`` standard errors around the percentile.
    Then all scenarios are counted below the bounds and listed between them, tile by tile.  Rows
    whose bounds miss the percentile are listed in full.  Rows without scenarios are absent."""
    names = weights.columns
    scenarios = scenarios.select(key, "scenario", "factors").checkpoint()
    sizes = F.broadcast(scenarios.groupBy(key).agg(F.count("*").alias("n")))  # as few as the keys
    rows = weights.join(sizes, key).withColumn("k", nearest_rank(p, F.col("n")))
    few = scenarios.join(sizes, key).where(
        F.pmod(F.xxhash64(F.lit("pilot"), "scenario"), F.ceil(F.col("n") / pilot)) == 0).drop("n")
    kinds = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
    columns = rows.columns

    def products(part: pd.DataFrame, scenarios: pd.DataFrame) -> Iterator[np.ndarray]:
        # Each is added up in the same order whatever the other rows, so both passes get the same.
        factors = np.stack(scenarios["factors"].to_list(), axis=1)
        for row in part["weights"]:
            yield (factors * row[:, None]).sum(axis=0)

    def bounds(part: pd.DataFrame, scenarios: pd.DataFrame) -> pd.DataFrame:
        low, high = [], []
        if len(scenarios):
            for values, k, n in zip(products(part, scenarios), part["k"], part["n"]):
                m = len(values)
                error = 0 if m == n else margin * np.sqrt(m * (k / n) * (1 - k / n)) + 1
                first, last = int(np.floor(k / n * m - 1 - error)), int(np.ceil(k / n * m - 1 + error))
                values.sort()
                low.append(values[first] if first >= 0 else -np.inf)
                high.append(values[last] if last < m else np.nan)
        else:
            low, high = [-np.inf] * len(part), [np.nan] * len(part)
        return part[columns].assign(low=low, high=high)

    def near(part: pd.DataFrame, scenarios: pd.DataFrame) -> pd.DataFrame:
        below, values, counts = [], [], []
        if not len(scenarios):
            return part[:0][columns].assign(below=0, values=None, counts=None)
        for found, low, high in zip(products(part, scenarios), part["low"], part["high"]):
            under = found < low
            value, count = np.unique(found[~under & ~(found > high)], return_counts=True)
            below.append(int(under.sum()))
            values.append(value)
            counts.append(count)
        return part[columns].assign(below=below, values=values, counts=counts)

    def cogrouped(left: DataFrame, right: DataFrame, work, more: str, **sizes: int) -> DataFrame:
        left, right = deal_tiles(left, key, right, key, **sizes)
        return left.groupBy("_tile").cogroup(right.groupBy("_tile")).applyInPandas(work, f"{kinds}, {more}")

    def select(bounded: DataFrame) -> DataFrame:
        listed = cogrouped(bounded, scenarios, near, "below long, values array<double>, counts array<long>")
        merged = listed.groupBy(*columns).agg(
            (F.col("k") - F.sum("below")).alias("need"),
            F.array_sort(F.flatten(F.collect_list(F.arrays_zip("values", "counts")))).alias("near"))
        start = F.struct(F.col("need").alias("left"), F.lit(None).cast("double").alias("value"))
        place = F.aggregate("near", start, lambda at, e: F.when(at["left"] > 0, F.struct(
            (at["left"] - e["counts"]).alias("left"), e["values"].alias("value"))).otherwise(at))
        return merged.withColumn("place", place).select(
            *columns, F.when(F.col("place.left") <= 0, F.col("place.value")).alias("value"))

    found = select(cogrouped(rows, few, bounds, "low double, high double", bucket=2 * pilot).checkpoint()).checkpoint()
    missed = found.where(F.col("value").isNull())
    if not missed.isEmpty():
        unbounded = missed.drop("value").withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("nan"))})
        found = found.where(F.col("value").isNotNull()).unionByName(select(unbounded))
    return found.select(*names, "n", "value")
