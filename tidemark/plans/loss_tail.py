"""Reports on the tail of the scenario losses: how sure it is, what would shorten it, how much of it
is used up, and which few scenarios stand for it."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.interpolation import on_line
from tidemark.operators import lookups as L
from tidemark.operators.curves import snapshot_diff
from tidemark.operators.percentiles import kth_per_measure, kth_smallest, nearest_rank
from tidemark.operators.reshape import join_on_keys
from tidemark.plans import hedge as H
from tidemark.sources import sinks
from tidemark.sources.snapshots import newest_load, newest_load_per
from tidemark.sources.tables import Tables, tables

CURRENCY = ["security_currency"]
#: Maturities, in years, that can be traded at any time.
TRADE_TENORS = (2, 5, 10, 30)
#: Most scenarios in a representative set, the percentiles it keeps, and how far off they may be.
SET_SIZE, KEPT_LEVELS, TOLERANCE = 200, ("0.90", "0.95", "0.99"), "0.005"


def _losses(spark: SparkSession, tables_dir: str | Tables, run_date: str | dt.date | None
            ) -> tuple[H.HedgeInputs, H.LossInputs, DataFrame]:
    """The hedge job's inputs and its saved losses per currency and scenario."""
    inputs = H.read_hedge_inputs(spark, tables_dir, run_date)
    H.validate_hedge_inputs(inputs)
    priced = H.loss_inputs(spark, inputs)
    return inputs, priced, H.summed_losses(priced).checkpoint()


# ---------------------------------------------------------------- confidence

def binomial_quantile(n: int, chance: float, level: float) -> int:
    """The least k such that at most k of n draws succeed with probability ``level`` or more."""
    reach = int(12 * math.sqrt(n * chance * (1 - chance))) + 12
    total = 0.0
    for k in range(max(0, int(n * chance) - reach), n + 1):
        total += math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                          + k * math.log(chance) + (n - k) * math.log(1 - chance))
        if total >= level:
            return k
    return n


def hedge_loss_confidence(spark: SparkSession, tables_dir: str | Tables,
                          run_date: str | dt.date | None = None, confidence: float = 0.95) -> DataFrame:
    """A range for each 95th-percentile loss that holds the true one with the given confidence,
    as only so many scenarios were drawn.

    How many of n draws lie below the true percentile is binomial.  Its quantiles are therefore the
    ranks of two losses that enclose the percentile, whatever the distribution of the losses."""
    _, _, losses = _losses(spark, tables_dir, run_date)
    p = float(H.PERCENTILE)
    ranks = []
    for r in losses.groupBy(*CURRENCY).agg(F.countDistinct("scenario").alias("n")).collect():
        low = binomial_quantile(r["n"], p, (1 - confidence) / 2)
        high = binomial_quantile(r["n"], p, (1 + confidence) / 2) + 1
        ranks += [(r[0], "loss_low", max(1, low)), (r[0], "loss_high", min(r["n"], high))]
    bounds = spark.createDataFrame(ranks, "security_currency string, bound string, _k long")
    by = [*CURRENCY, "bound"]
    ranked = join_on_keys(losses, F.broadcast(bounds), CURRENCY).select(*by, "_k", *H.MEASURES)
    wide = (kth_per_measure(ranked, by, H.MEASURES, "_k", few_groups=True)
            .groupBy(*CURRENCY, "measure").pivot("bound", ["loss_low", "loss_high"]).agg(F.first("value")))
    loss = H.percentile_report(losses, CURRENCY).unpivot(CURRENCY, list(H.MEASURES), "measure", "loss")
    return join_on_keys(loss, wide, [*CURRENCY, "measure"]).select(
        *CURRENCY, "measure", "loss", "loss_low", "loss_high")


# ---------------------------------------------------------------- trades

def _least_squares(products: pd.Series) -> pd.Series:
    """The smallest x that minimises |L + Sx|, from the flattened sums of S'S and S'L."""
    n = len(TRADE_TENORS)
    out = []
    for flat in products:
        sums = np.asarray(flat, float).reshape(n, n + 1)
        out.append((-np.linalg.pinv(sums[:, :n], rcond=1e-12, hermitian=True) @ sums[:, n]).tolist())
    return pd.Series(out)


def hedge_trades(spark: SparkSession, tables_dir: str | Tables, run_date: str | dt.date | None = None
                 ) -> DataFrame:
    """The trades in a few liquid maturities that would best cut each currency's scenario losses, in
    base-currency value per basis point, and the percentile loss before and after them.

    The best trades make the sum of the squared losses smallest.  Spark adds up the products of
    shocks and losses; what is left to solve is a 4 x 4 system per currency."""
    _, priced, losses = _losses(spark, tables_dir, run_date)
    shocks = priced.shocks.groupBy(F.col("currency").alias("shock_ccy"), "scenario").agg(
        *[F.max(F.when(F.col("tenor") == tenor, 100 * F.col("shock"))).alias(f"_s{tenor}") for tenor in TRADE_TENORS])
    names = [f"_s{tenor}" for tenor in TRADE_TENORS]
    rows = (L.resolve_currency(losses, *CURRENCY, priced.shocks.select("currency"), "shock_ccy")
            .join(shocks, ["shock_ccy", "scenario"], "left").fillna(0.0, names)
            .select(*CURRENCY, "scenario", F.col("total").alias("loss_before"), *names).checkpoint())
    products = F.array(*[F.sum(F.col(a) * F.col(b)) for a in names for b in [*names, "loss_before"]])
    solve = F.pandas_udf(_least_squares, "array<double>")
    trades = rows.groupBy(*CURRENCY).agg(products.alias("_p"), F.countDistinct("scenario").alias("_n")).select(
        *CURRENCY, nearest_rank(H.PERCENTILE, F.col("_n")).alias("_k"), solve("_p").alias("_x")).checkpoint()
    hedged = F.col("loss_before") + sum(F.col(name) * F.get("_x", F.lit(i)) for i, name in enumerate(names))
    after = join_on_keys(rows, F.broadcast(trades), CURRENCY).select(
        *CURRENCY, "_k", "loss_before", hedged.alias("loss_after"))
    ends = (kth_per_measure(after.checkpoint(), CURRENCY, ["loss_before", "loss_after"], "_k", few_groups=True)
            .groupBy(*CURRENCY).pivot("measure", ["loss_before", "loss_after"]).agg(F.first("value")))
    tenors = F.array(*[F.lit(float(tenor)) for tenor in TRADE_TENORS])
    return join_on_keys(trades, ends, CURRENCY).select(
        *CURRENCY, F.inline(F.arrays_zip(tenors.alias("tenor"), F.col("_x").alias("trade_dv01"))),
        "loss_before", "loss_after")


# ---------------------------------------------------------------- use of the limit

def hedge_loss_to_date(spark: SparkSession, tables_dir: str | Tables, run_date: str | dt.date | None = None
                       ) -> DataFrame:
    """How much of each currency's percentile loss, convexity aside, the moves of its government
    curve since the quarter end have used up, for every day with a curve."""
    inputs, priced, losses = _losses(spark, tables_dir, run_date)
    curves = tables(spark, tables_dir).par_curves.where("curve_name = 'GOVT'")
    quarter_end = F.lit(inputs.quarter_end)
    moves = snapshot_diff(newest_load_per(curves, ["reporting_date"], F.col("reporting_date") > quarter_end),
                          newest_load(curves, F.col("reporting_date") == quarter_end), by=["reporting_date"])
    point = F.struct("tenor", F.col("rate_change").alias("value"))
    lines = moves.where("rate_change is not null").groupBy(
        "reporting_date", F.col("currency_code").alias("security_currency")).agg(
        F.array_sort(F.collect_list(point)).alias("points"))
    exposure = (priced.partial.where("asset_holding is not null").groupBy(*CURRENCY, "tenor")
                .agg(F.sum("partial_dv01").alias("amount")))
    loss = (lines.join(exposure, CURRENCY).groupBy("reporting_date", *CURRENCY)
            .agg(F.sum(F.col("amount") * on_line(F.col("points"), F.col("tenor"))).alias("loss")))
    n = losses.groupBy(*CURRENCY).agg(F.countDistinct("scenario").alias("_n"))
    linear = join_on_keys(losses, F.broadcast(n), CURRENCY).select(
        *CURRENCY, (F.col("liab_linear") + F.col("bond") + F.col("bank")).alias("loss_limit"),
        nearest_rank(H.PERCENTILE, F.col("_n")).alias("_k"))
    limit = kth_smallest(linear, CURRENCY, "loss_limit", "_k", few_groups=True)
    return loss.join(limit, CURRENCY, "left").select(
        "reporting_date", *CURRENCY, "loss", "loss_limit",
        F.when(F.col("loss_limit") > 0, F.col("loss") / F.col("loss_limit")).alias("used"),
        (F.col("loss") > F.col("loss_limit")).alias("breached"))


# ---------------------------------------------------------------- representative scenarios

def _thinned(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """New weights, 0 for all but as many points as they have features, with the same weighted sums.
    Any change of weights that leaves the sums alone is followed until a weight reaches 0."""
    _, sizes, directions = np.linalg.svd(points.T)
    rank = int((sizes > 1e-9 * sizes[0]).sum())
    free, weights = directions[rank:], weights.copy()
    while len(free):
        step = free[-1]
        up = step > 1e-12 * np.abs(step).max()
        ratio = np.where(up, weights / np.where(up, step, 1), np.inf)
        at = int(ratio.argmin())
        weights = np.maximum(weights - ratio[at] * step, 0)
        weights[at] = 0
        free = free[:-1] - np.outer(free[:-1, at] / step[at], step)
        free /= np.maximum(np.abs(free).max(axis=1, keepdims=True), 1e-300)
    return weights


def recombined(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few of ``points``, by place, and their new weights: all weighted sums of the features stay,
    and no more points are left than there are features.  The first feature must be 1 everywhere.

    Points are thinned as blocks, each standing for its mean, until the blocks are single points."""
    features = points.shape[1]
    kept = np.arange(len(points))
    while len(kept) > features:
        blocks = np.array_split(np.arange(len(kept)), min(len(kept), 2 * features))
        mass = np.array([weights[b].sum() for b in blocks])
        means = np.stack([weights[b] @ points[kept[b]] / m for b, m in zip(blocks, mass)])
        new = _thinned(means, mass)
        left = np.concatenate([b for b, m in zip(blocks, new) if m > 0])
        scale = np.concatenate([np.full(len(b), m / old) for b, m, old in zip(blocks, new, mass) if m > 0])
        if len(left) == len(kept):
            break
        kept, weights = kept[left], weights[left] * scale
    return kept, weights


def _recombine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.RecordBatch | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        joined = batch if held is None else pa.concat_batches([held, batch])
        points = np.stack([v.values.to_numpy() for v in joined.column("features")]).astype(float)
        kept, weights = recombined(points, joined.column("weight").to_numpy())
        held = joined.take(pa.array(kept))
        held = held.set_column(held.schema.get_field_index("weight"), "weight", pa.array(weights))
    if held is not None:
        yield held


def representative_scenarios(spark: SparkSession, tables_dir: str | Tables, run_date: str | dt.date | None = None,
                             size: int = SET_SIZE) -> DataFrame:
    """At most ``size`` weighted scenarios that keep the loss tail of every currency and of the company,
    for models too slow to run on all scenarios.

    A percentile is kept if the scenarios below a bound just above it, and those below one just under
    it, weigh as much as before.  These weights are sums over scenarios, and a weighted set can always
    be cut to as many members as it has such sums without changing any.  Sets cut on their own can be
    put together and cut again, so each task cuts its part, and the parts meet in rounds.

    All scenarios come back, with weight 1, if there are no more than ``size``.  Six sums are kept for
    each currency; more currencies than the size allows for are an error."""
    _, _, losses = _losses(spark, tables_dir, run_date)
    return scenario_set(losses.select("security_currency", "scenario", "total"), size)


def scenario_set(losses: DataFrame, size: int = SET_SIZE) -> DataFrame:
    """The representative scenarios of saved losses (security_currency, scenario, total)."""
    n = losses.select(F.countDistinct("scenario")).first()[0]
    if n <= size:
        return losses.select("scenario").distinct().withColumn("weight", F.lit(1.0))
    units = [r[0] for r in losses.select(*CURRENCY).distinct().collect()]
    if 6 * (len(units) + 1) + 1 > size:
        raise ValueError(f"{size} scenarios can't keep the tails of {len(units)} currencies")
    each = [F.coalesce(F.sum(F.when(F.col("security_currency").eqNullSafe(F.lit(u)), F.col("total"))), F.lit(0.0))
            for u in units]
    totals = losses.groupBy("scenario").agg(F.array(*each, F.sum("total")).alias("totals")).checkpoint()
    ranks = [max(1, math.ceil((float(level) + sign * float(TOLERANCE)) * n))
             for level in KEPT_LEVELS for sign in (-1, 1)]
    long = totals.select(F.posexplode("totals").alias("unit", "total"),
                         F.explode(F.array(*[F.lit(k).cast("long") for k in ranks])).alias("_k"))
    long = long.withColumn("rank", F.col("_k"))
    cuts = {(r["unit"], r["rank"]): r["total"]
            for r in kth_smallest(long, ["unit", "rank"], "total", "_k", few_groups=True).collect()}
    features = [F.lit(1.0)]
    for unit in range(len(units) + 1):
        total = F.get("totals", F.lit(unit))
        for i, rank in enumerate(ranks):
            cut = F.lit(cuts[unit, rank])
            features.append((total < cut if i % 2 == 0 else total <= cut).cast("double"))
    alike = (totals.select("scenario", F.array(*features).alias("features")).groupBy("features")
             .agg(F.min("scenario").alias("scenario"), F.count("*").cast("double").alias("weight")))
    parts = n // 50_000 + 1
    while True:
        alike = alike.repartition(parts).mapInArrow(_recombine, alike.schema)
        if parts == 1:
            return alike.select("scenario", "weight")
        parts = -(-parts // 100)


# ---------------------------------------------------------------- pooled distributions

def _input_loads(inputs: H.HedgeInputs) -> str:
    """The load times of a quarter's inputs, in which a saved distribution of its losses is dated."""
    slices = (inputs.exposures, inputs.portfolio_map, inputs.hierarchy, inputs.fx, inputs.shocks,
              inputs.avg_shocks, inputs.gamma)
    newest = [df.agg(F.max("ingestion_ts").cast("string").alias("t")).select(F.lit(i).alias("i"), "t")
              for i, df in enumerate(slices)]
    return "|".join(str(r["t"]) for r in sorted(reduce(DataFrame.unionByName, newest).collect()))


def save_loss_distributions(spark: SparkSession, tables_dir: str | Tables, store: str, accuracy: int = 1024) -> int:
    """Save a sketch of each currency's losses for every quarter end with shocks; returns how many
    quarters were priced.  A quarter whose inputs have had no new load since is left as it is."""
    t = tables(spark, tables_dir)
    saved = sinks.read_or_none(spark, store)
    done = {tuple(r) for r in saved.select("quarter_end", "loads").distinct().collect()} if saved else set()
    quarters = [r[0] for r in t.ear_shocks.where("effective_date is not null").select("effective_date").distinct().collect()]
    priced = 0
    for quarter in quarters:
        inputs = H.read_hedge_inputs(spark, t, quarter_end=quarter)
        loads = _input_loads(inputs)
        if (quarter, loads) in done:
            continue
        sketches = H.summed_losses(H.loss_inputs(spark, inputs)).groupBy(*CURRENCY).agg(
            F.kll_sketch_agg_double("total", F.lit(accuracy)).alias("losses"))
        sinks.replace_partitions(sketches.select(F.lit(quarter).alias("quarter_end"), F.lit(loads).alias("loads"), "*"),
                                 store, "quarter_end")
        priced += 1
    return priced


def pooled_loss_percentiles(spark: SparkSession, tables_dir: str | Tables, store: str | None = None,
                            levels: tuple[float, ...] = (0.90, 0.95, 0.99)) -> DataFrame:
    """Percentiles of each currency's losses over the scenarios of all quarters together.

    They come from the sketches saved in ``store``: when a quarter is added, no older one is priced or
    read again.  A sketch's rank error is about 0.3 % of the losses; every value is one of them."""
    store = store or sinks.workspace(spark, "loss-distributions")
    save_loss_distributions(spark, tables_dir, store)
    pooled = spark.read.parquet(store).groupBy(*CURRENCY).agg(
        F.countDistinct("quarter_end").alias("quarters"), F.kll_merge_agg_double("losses").alias("_all"))
    return pooled.select(*CURRENCY, "quarters", F.kll_sketch_get_n_double("_all").alias("losses"), F.inline(F.array(
        *[F.struct(F.lit(p).alias("level"), F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias("loss"))
          for p in levels])))
