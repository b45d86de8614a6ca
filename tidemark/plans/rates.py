"""Reports on exchange rates and yield curves over time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.interpolation import median, on_line
from tidemark.functions.text import clean_code
from tidemark.operators.as_of import join_as_of
from tidemark.operators.curves import CURVE_KEYS, curve_points
from tidemark.operators.lookups import BASE_CURRENCY
from tidemark.operators.reshape import tenor_columns
from tidemark.plans.context import resolve_context
from tidemark.sources.snapshots import newest_load_per
from tidemark.sources.tables import Tables, tables

CURVE = ("currency_code", "curve_name")
#: Tenors, in years, whose joint moves make up a curve's factors.
FACTOR_TENORS = (1, 2, 3, 5, 7, 10, 20, 30)


def exposure_value_as_known(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """What each exposure load was worth at the exchange rates known when it arrived, and at the
    rates as restated since.

    An exposure is valued at the rates of the day before its business date.  A currency that the
    load of rates lacks has no value, but the base currency is always worth 1."""
    t = tables(spark, tables_dir)
    exposures, fx = t.dv01_exposures, t.fx_rates
    cells = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c, _ in tenor_columns(exposures)]
    loads = (exposures.groupBy("feed", "inception_date", "ingestion_ts",
                               clean_code("security_currency").alias("security_currency"))
             .agg(F.sum(sum(cells[1:], cells[0])).alias("total_dv01"))
             .withColumn("date", F.date_sub("inception_date", 1)))
    arrivals = fx.select("date", "ingestion_ts", F.col("ingestion_ts").alias("load")).distinct()
    newest = fx.groupBy("date").agg(F.max("ingestion_ts").alias("current_load"))
    loads = join_as_of(loads, arrivals, ["date"], "known").withColumn("known_load", F.col("known.load"))
    rates = fx.groupBy("date", "ingestion_ts", clean_code("code").alias("security_currency")).agg(
        F.max("bs_rate").alias("rate"))
    out = loads.join(newest, "date", "left")
    for name in ("known", "current"):
        side = rates.withColumnsRenamed({"ingestion_ts": f"{name}_load", "rate": f"{name}_rate"})
        out = out.join(side, ["date", f"{name}_load", "security_currency"], "left").withColumn(
            f"{name}_rate", F.coalesce(f"{name}_rate", F.when(F.col("security_currency") == BASE_CURRENCY, 1.0))
        ).withColumn(f"{name}_value", F.col("total_dv01") * F.col(f"{name}_rate"))
    return out.select("feed", "inception_date", "ingestion_ts", "security_currency", "total_dv01",
                      "known_rate", "current_rate", "known_value", "current_value",
                      F.round(F.col("current_value") - F.col("known_value"), 2).alias("revaluation"))


def _dated_points(curves: DataFrame) -> DataFrame:
    """One value per date, curve and tenor, each date at its newest load; nulls are no points."""
    current = newest_load_per(curves, ["reporting_date"]).where("parcurvevalue is not null")
    return curve_points(current, ["reporting_date", *CURVE_KEYS]).withColumnRenamed("parcurvevalue", "value")


def zero_curves(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Discount factors, zero-coupon rates and forward rates of every par curve for whole years.

    With annual coupons at the par rate, a bond is worth 1, so each year's discount factor follows
    from those before it.  From the first year without a positive one on, the rates are null."""
    point = F.struct("tenor", "value")
    curves = (_dated_points(tables(spark, tables_dir).par_curves).groupBy("reporting_date", *CURVE)
              .agg(F.array_sort(F.collect_list(point)).alias("points"), F.max("tenor").alias("longest"))
              .where("longest >= 1"))
    years = F.sequence(F.lit(1), F.floor("longest").cast("int"))
    no_years = F.array().cast("array<struct<year: int, par_rate: double, discount_factor: double, before: double>>")
    start = F.struct(F.lit(0.0).alias("annuity"), F.lit(1.0).alias("last"), no_years.alias("years"))

    def next_year(done, year):
        par = on_line(F.col("points"), year.cast("double"))
        factor = F.try_divide(1 - par / 100 * done["annuity"], 1 + par / 100)
        factor = F.when(done["last"].isNotNull() & (factor > 0), factor)
        row = F.struct(year.alias("year"), par.alias("par_rate"), factor.alias("discount_factor"),
                       done["last"].alias("before"))
        return F.struct((done["annuity"] + factor).alias("annuity"), factor.alias("last"),
                        F.concat(done["years"], F.array(row)).alias("years"))

    rows = curves.select("reporting_date", *CURVE, F.inline(F.aggregate(years, start, next_year)["years"]))
    factor = F.col("discount_factor")
    return rows.select("reporting_date", *CURVE, "year", "par_rate", "discount_factor",
                       (100 * (F.pow(factor, -1 / F.col("year")) - 1)).alias("zero_rate"),
                       (100 * (F.col("before") / factor - 1)).alias("forward_rate"))


def _factors(covariances: pd.Series) -> pd.Series:
    """The three strongest eigenvectors of each flattened covariance matrix of a curve's moves."""
    n = len(FACTOR_TENORS)
    out = []
    for flat in covariances:
        strength, vectors = np.linalg.eigh(np.asarray(flat, float).reshape(n, n))
        strength, vectors = np.maximum(strength[::-1], 0), vectors[:, ::-1]
        vectors = np.where(vectors[-1] < 0, -vectors, vectors)
        total = strength.sum()
        out.append([{"factor": i + 1, "loadings": vectors[:, i].tolist(),
                     "explained": strength[i] / total if total else None} for i in range(3)])
    return pd.Series(out)


def curve_factors(spark: SparkSession, tables_dir: str | Tables, run_date: str | dt.date | None = None,
                  least_dates: int = 10) -> DataFrame:
    """How each yield curve moves from day to day since the quarter end: its three strongest
    factors, usually its level, slope and curvature, and the share of all movement they explain.

    Spark adds up the covariances; only the eigenvectors of an 8 x 8 matrix per curve take Python.
    Dates that lack one of the tenors don't count, nor do curves with fewer than ``least_dates``."""
    t = tables(spark, tables_dir)
    start = resolve_context(t.dim_members, run_date).quarter_end
    names = [f"_{tenor}" for tenor in FACTOR_TENORS]
    dates = (_dated_points(t.par_curves.where(F.col("reporting_date") >= F.lit(start)))
             .groupBy("reporting_date", *CURVE)
             .agg(*[F.max(F.when(F.col("tenor") == tenor, F.col("value"))).alias(name)
                    for tenor, name in zip(FACTOR_TENORS, names)]).dropna(subset=names))
    by_date = Window.partitionBy(*CURVE).orderBy("reporting_date")
    changes = dates.select(*CURVE, *[(F.col(c) - F.lag(c).over(by_date)).alias(c) for c in names])
    pairs = {(a, b): F.covar_samp(a, b) for i, a in enumerate(names) for b in names[i:]}
    matrix = F.array(*[pairs.get((a, b), pairs.get((b, a))) for a in names for b in names])
    curves = (changes.groupBy(*CURVE).agg(F.count("*").alias("n"), matrix.alias("covariance"))
              .where(F.col("n") >= least_dates))
    tenors = F.array(*[F.lit(float(tenor)) for tenor in FACTOR_TENORS])
    factors = F.pandas_udf(_factors, "array<struct<factor: int, loadings: array<double>, explained: double>>")
    return (curves.select(*CURVE, F.inline(factors("covariance")))
            .select(*CURVE, "factor", "explained", F.inline(F.arrays_zip(tenors.alias("tenor"),
                                                                         F.col("loadings").alias("loading"))))
            .select(*CURVE, "factor", "tenor", "loading", "explained"))


def suspicious_curve_points(spark: SparkSession, tables_dir: str | Tables, history: int = 20,
                            least: int = 10, factor: float = 8.0) -> DataFrame:
    """Curve points that jump far more than they recently did.

    A move is compared with the ``history`` moves before it: it is suspicious if it lies further
    from their median than ``factor`` times their median distance from it.  With fewer than
    ``least`` earlier moves a point isn't judged."""
    series = Window.partitionBy(*CURVE_KEYS).orderBy("reporting_date")
    points = _dated_points(tables(spark, tables_dir).par_curves)
    moves = points.withColumn("move", F.col("value") - F.lag("value").over(series)).withColumn(
        "recent", F.collect_list("move").over(series.rowsBetween(-history, -1)))
    judged = moves.where(F.size("recent") >= least).withColumn("usual_move", median(F.col("recent"))).withColumn(
        "usual_spread", median(F.transform("recent", lambda m: F.abs(m - F.col("usual_move")))))
    far = F.round(F.abs(F.col("move") - F.col("usual_move")), 8) > F.round(factor * F.col("usual_spread"), 8)
    return judged.where(far).select("reporting_date", *CURVE_KEYS, "value", "move", "usual_move", "usual_spread")
