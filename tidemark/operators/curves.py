"""Curve and sensitivity-grid operators of the daily forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import spline as S
from tidemark.functions.scenarios import TERMINAL_TENOR, max_tenor, scenario_kind, shock_bp
from tidemark.operators.reshape import join_on_keys

CURVE_KEYS = ("currency_code", "curve_name", "tenor")
RATINGS = ("GOVT", "AAA", "AA", "A", "BBB", "BB")
SPREAD_RATINGS = RATINGS[1:]
GRID_SHOCKS = (-200, -100, -50, 0, 50, 100, 200)
GRID_COLUMNS = ("v_m200", "v_m100", "v_m50", "v_0", "v_p50", "v_p100", "v_p200")
DECUMULATE_METHODS = ("prefix_sum", "lag")
EXTRAPOLATE_METHODS = ("as_written", "reconciled")


def curve_points(curves: DataFrame, keys: Sequence[str] = CURVE_KEYS,
                 value: str = "parcurvevalue") -> DataFrame:
    """One row per ``keys``; repeated points keep the greatest value."""
    return curves.groupBy(*keys).agg(F.max(value).alias(value))


def snapshot_diff(today: DataFrame, base: DataFrame, keys: Sequence[str] = CURVE_KEYS,
                  value: str = "parcurvevalue", out: str = "rate_change",
                  by: Sequence[str] = ()) -> DataFrame:
    """Move in basis points between two snapshots of a curve table, matched exactly on
    ``keys``; points missing on either side are absent; rounded half away from zero.
    ``today`` may hold several snapshots, told apart by the columns ``by``."""
    t = curve_points(today, [*by, *keys], value).withColumnRenamed(value, "_today")
    b = curve_points(base, keys, value).withColumnRenamed(value, "_base")
    return t.join(b, list(keys), "inner").select(
        *by, *keys, F.round((F.col("_today") - F.col("_base")) * F.lit(100.0), 4).alias(out))


def parse_labels(df: DataFrame, label: str = "scenario_name") -> DataFrame:
    c = F.col(label)
    return df.withColumns({"shock": shock_bp(c), "max_tenor": max_tenor(c),
                           "scenario_type": scenario_kind(c)})


def sensitivity_grid(model_inputs: DataFrame, group: Sequence[str],
                     decumulate: str = "prefix_sum", extrapolate: str = "as_written"
                     ) -> DataFrame:
    """Incremental value impact per group and tenor bucket at seven shocks.

    Amounts are cumulative over tenors up to the label's tenor; the parallel result
    completes each partial curve as the terminal tenor.  ``decumulate``: subtract the
    sum of all earlier amounts (``prefix_sum``) or only the previous one (``lag``).
    ``extrapolate``: the +-200 bp rescaling divides by ``2T100 - 2T50`` (``as_written``)
    or by ``3T100 - 2T50`` (``reconciled``, whose buckets add up to the parallel result).
    """
    if decumulate not in DECUMULATE_METHODS:
        raise ValueError(f"decumulate must be one of {DECUMULATE_METHODS}")
    if extrapolate not in EXTRAPOLATE_METHODS:
        raise ValueError(f"extrapolate must be one of {EXTRAPOLATE_METHODS}")
    g = list(group)
    mi = parse_labels(model_inputs)
    parallel = F.col("scenario_type") == "RF"
    partial = F.col("scenario_type") == "PARTIAL"
    buckets = (mi.where(F.col("shock").isin(-100, -50, 50, 100)
                        & (partial | (parallel & F.col("max_tenor").isNull())))
               .withColumn("tenor", F.when(parallel, F.lit(TERMINAL_TENOR))
                           .otherwise(F.col("max_tenor"))))
    w = Window.partitionBy(*g, "shock").orderBy("tenor", "amount")
    if decumulate == "prefix_sum":
        earlier = F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, -1))
        v = F.col("amount") - F.coalesce(earlier, F.lit(0.0))
    else:
        prev = F.lag("amount").over(w)
        v = F.when(F.row_number().over(w) == 1, F.col("amount")).otherwise(F.col("amount") - prev)
    per = (buckets.withColumn("v", v).groupBy(*g, "tenor")
           .agg(*[F.sum(F.when(F.col("shock") == s, F.col("v"))).alias(f"_v{s}")
                  for s in (-100, -50, 50, 100)]))
    wg = Window.partitionBy(*g)
    per = per.withColumns({f"_t{s}": F.sum(f"_v{s}").over(wg) for s in (-100, -50, 50, 100)})
    par = (mi.where(parallel & F.col("max_tenor").isNull())
           .where(F.col("shock").isin(-200, 200))
           .groupBy(*g).agg(*[F.max(F.when(F.col("shock") == s, F.col("amount"))).alias(f"_p{s}")
                              for s in (-200, 200)]))
    k = 2.0 if extrapolate == "as_written" else 3.0

    def ext(sign: int) -> Column:
        v100, v50 = F.col(f"_v{sign * 100}"), F.col(f"_v{sign * 50}")
        t100, t50 = F.col(f"_t{sign * 100}"), F.col(f"_t{sign * 50}")
        num = (F.lit(3.0) * v100 - F.lit(2.0) * v50) * F.col(f"_p{sign * 200}")
        return F.try_divide(num, F.lit(k) * t100 - F.lit(2.0) * t50)

    out = join_on_keys(per, par, g)

    def z(c: Column) -> Column:
        return F.coalesce(c, F.lit(0.0))

    return out.select(*g, F.col("tenor").cast("int").alias("tenor"),
                      z(ext(-1)).alias("v_m200"), z(F.col("_v-100")).alias("v_m100"),
                      z(F.col("_v-50")).alias("v_m50"), F.lit(0.0).alias("v_0"),
                      z(F.col("_v50")).alias("v_p50"), z(F.col("_v100")).alias("v_p100"),
                      z(ext(1)).alias("v_p200"))


def spline_revalue(df: DataFrame, at: dict[str, Column], values: Sequence[str] = GRID_COLUMNS,
                   knots: Sequence[float] = S.GRID_KNOTS, boundary: str = "natural"
                   ) -> DataFrame:
    """Add one column per entry of ``at``: the cubic spline through the row's grid
    values evaluated at that rate move.  Pure column arithmetic (no UDF)."""
    vals = [F.col(v) for v in values]
    moments = S.moment_columns(vals, knots, boundary)
    mcols = [f"_m{i}" for i in range(len(knots))]
    with_m = df.withColumns(dict(zip(mcols, moments)))
    mref = [F.col(m) for m in mcols]
    return with_m.withColumns({name: S.evaluate(x, vals, mref, knots)
                               for name, x in at.items()}).drop(*mcols)


def blend_spreads(moves: DataFrame, weights: DataFrame, by: Sequence[str] = (),
                  other_rate: float = 0.0) -> DataFrame:
    """Risk-free move plus the weighted sum of spread moves per (portfolio, currency,
    tenor) and any extra ``by`` keys shared by both sides (e.g. the forecast date).
    ``weights``: (portfolio, currency, tenor, rating, weight) for the tenors a portfolio
    has weights at; missing moves and weights count as 0.  ``other_rate`` is added to
    every move, in whole basis points: a fraction is cut off."""
    by = list(by)
    m = moves.select(*[F.col(b).alias(f"_m_{b}") for b in by],
                     F.col("currency_code").alias("_mc"), F.col("curve_name").alias("_mr"),
                     F.col("tenor").alias("_mt"), "rate_change")
    keys = [*by, "lowest_level_portfolio_name", "currency_code", "tenor"]
    cond = ((F.col("currency_code") == F.col("_mc")) & (F.col("tenor") == F.col("_mt"))
            & (F.col("rating") == F.col("_mr")))
    for b in by:
        cond = cond & (F.col(b) == F.col(f"_m_{b}"))
    j = weights.join(m, cond, "left")
    rf = F.max(F.when(F.col("rating") == "GOVT", F.col("rate_change")))
    spread = F.round(F.sum(F.when(F.col("rating") != "GOVT",
                                  F.coalesce(F.col("weight"), F.lit(0.0))
                                  * F.coalesce(F.col("rate_change"), F.lit(0.0)))), 4)
    agg = j.groupBy(*keys).agg(
        F.coalesce(rf, F.lit(0.0)).alias("rf_rate_change"),
        F.coalesce(spread, F.lit(0.0)).alias("blended_corporate_spread_change"))
    other = F.lit(float(int(other_rate)))
    base = other + F.col("rf_rate_change") + F.col("blended_corporate_spread_change")
    return agg.select(*keys, other.alias("other_rate_change"), "rf_rate_change",
                      "blended_corporate_spread_change",
                      (other + F.col("rf_rate_change")).alias("other_rf"),
                      base.alias("total_rate_change_base"),
                      (base + F.lit(50.0)).alias("total_rate_change_up50"),
                      (base - F.lit(50.0)).alias("total_rate_change_down50"))
