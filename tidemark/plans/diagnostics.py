"""Audit, snapshot and data-quality jobs around the hedge and forecast inputs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import spline as S
from tidemark.functions.scenarios import MODEL_SCENARIOS, max_tenor, scenario_kind, shock_bp
from tidemark.functions.text import clean_code, int_text, normalize_name
from tidemark.operators import curves as C
from tidemark.operators import quality as Q
from tidemark.operators.reshape import join_on_keys, tenor_columns
from tidemark.operators.similar_names import nearest_names
from tidemark.plans import forecast as FC
from tidemark.plans import hedge as H
from tidemark.plans.context import resolve_context
from tidemark.sources.snapshots import (incremental_scan as _incremental, latest_per_part,
                                        latest_period, newest_load, newest_load_per)
from tidemark.sources.tables import BUSINESS_DATE, EXPECTED_COLUMNS, Tables, tables

EXPOSURE_COLUMNS = EXPECTED_COLUMNS["dv01_exposures"]
DEFAULT_MARK = dt.datetime(2026, 4, 6, 7, 55, 19, 880102)
DEFAULT_FEED_DATE = dt.date(2026, 4, 1)


# ---------------------------------------------------------------- snapshots

def incremental_scan(spark: SparkSession, tables_dir: str | Tables,
                     mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Exposure rows loaded strictly after the high-water mark (all rows without one)."""
    return _incremental(tables(spark, tables_dir).dv01_exposures, mark).select(*EXPOSURE_COLUMNS)


def latest_feed_snapshot(spark: SparkSession, tables_dir: str | Tables,
                         feed_date: dt.date = DEFAULT_FEED_DATE) -> DataFrame:
    """Each feed's newest load for one business date."""
    d = tables(spark, tables_dir).dv01_exposures
    return newest_load_per(d, ["feed"], F.col("inception_date") == F.lit(feed_date)
                           ).select(*EXPOSURE_COLUMNS)


def latest_load_per_date(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """The exposure history compacted to the newest load of every feed and date."""
    d = tables(spark, tables_dir).dv01_exposures
    return newest_load_per(d, ["feed", "inception_date"]).select(*EXPOSURE_COLUMNS)


def latest_period_curves(spark: SparkSession, tables_dir: str | Tables,
                         reporting_date: str | None = None) -> DataFrame:
    """Par curves of the given (default: latest) business date at its newest load."""
    return latest_period(tables(spark, tables_dir).par_curves, "reporting_date", reporting_date)


def latest_per_part_sensitivities(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """The current sensitivity submission: newest load of each part's latest date."""
    s = latest_per_part(tables(spark, tables_dir).gam_sensitivities, FC.sensitivity_part(),
                        "reporting_date")
    return s.select("part", *EXPECTED_COLUMNS["gam_sensitivities"])


def load_inventory(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Rows per table, business date and load, flagging each slice's current load."""
    t = tables(spark, tables_dir)
    parts = []
    for name in EXPECTED_COLUMNS:
        bd = F.col(BUSINESS_DATE[name]) if name in BUSINESS_DATE else F.lit(None).cast("date")
        parts.append(t.read(name).groupBy(bd.alias("business_date"), "ingestion_ts")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "business_date", "ingestion_ts",
                             "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("table_name", "business_date")
    return out.withColumn("is_current", F.col("ingestion_ts") == F.max("ingestion_ts").over(w))


def exposure_restatement_diff(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """DV01 per key and tenor in each restated (feed, date)'s newest load against the
    load it replaced."""
    d = tables(spark, tables_dir).dv01_exposures
    loads = d.select("feed", "inception_date", "ingestion_ts").distinct()
    w = Window.partitionBy("feed", "inception_date").orderBy(F.col("ingestion_ts").desc())
    ranked = loads.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    restated = ranked.groupBy("feed", "inception_date").agg(F.max("_r").alias("_n")).where(
        F.col("_n") == 2)
    pick = ranked.join(restated.select("feed", "inception_date"), ["feed", "inception_date"])
    load = ["feed", "inception_date", "ingestion_ts"]
    rows = H.clean_dv01_rows(d.join(F.broadcast(pick), load, "left_semi")).join(F.broadcast(pick), load)
    keys = ["feed", "inception_date", "program_code", "legal_id", "security_currency", "tenor"]
    out = rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("_r") == 2, F.coalesce("dv01", F.lit(0.0))).otherwise(0.0)).alias("old_dv01"),
        F.sum(F.when(F.col("_r") == 1, F.coalesce("dv01", F.lit(0.0))).otherwise(0.0)).alias("new_dv01"))
    return out.withColumn("change", F.col("new_dv01") - F.col("old_dv01"))


def fx_restatement_diff(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Closing rates that differ between a month end's newest load and the one before it."""
    fx = tables(spark, tables_dir).fx_rates
    order = Window.partitionBy("date").orderBy(F.desc("ingestion_ts"))
    loads = fx.select("date", "ingestion_ts").distinct().withColumn("_r", F.row_number().over(order))
    rates = fx.join(F.broadcast(loads.where("_r <= 2")), ["date", "ingestion_ts"])
    old, new = F.col("_r") == 2, F.col("_r") == 1
    sides = rates.groupBy(clean_code("code").alias("code"), "date").agg(
        F.max(F.when(old, F.col("bs_rate"))).alias("old_rate"),
        F.max(F.when(new, F.col("bs_rate"))).alias("new_rate"),
        (~(F.max(old) & F.max(new))).alias("_alone"))
    restated = loads.where("_r = 2").select("date")
    return (sides.join(F.broadcast(restated), "date", "left_semi")
            .where(F.col("_alone") | ~F.col("old_rate").eqNullSafe(F.col("new_rate")))
            .select("code", "date", "old_rate", "new_rate",
                    (F.col("new_rate") - F.col("old_rate")).alias("change")))


def current_dimensions(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    from tidemark.plans.publish import current_dimensions as cd
    return cd(spark, tables_dir)


# ---------------------------------------------------------------- hedge-side checks

def _hedge(spark, tables_dir, run_date=None):
    inp = H.read_hedge_inputs(spark, tables_dir, run_date)
    return inp, H.loss_inputs(spark, inp, "segment")


def shock_cube_coverage(spark: SparkSession, tables_dir: str | Tables,
                        run_date: str | dt.date | None = None) -> DataFrame:
    """Scenarios, rows, null shocks and repeated keys per currency and tenor at q."""
    t = tables(spark, tables_dir)
    q = resolve_context(t.dim_members, run_date).quarter_end
    s = newest_load(t.ear_shocks, F.col("effective_date") == F.lit(q)).select(
        clean_code("currency").alias("currency"), F.round("tenor", 6).alias("tenor"),
        "scenario", "shocks")
    per = s.groupBy("currency", "tenor", "scenario").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("shocks").isNull(), 1)).alias("_nulls"))
    return per.groupBy("currency", "tenor").agg(
        F.count(F.lit(1)).alias("scenarios"), F.sum("_rows").alias("rows"),
        F.sum("_nulls").alias("null_shocks"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_keys"))


def unmapped_positions(spark: SparkSession, tables_dir: str | Tables,
                       run_date: str | dt.date | None = None) -> DataFrame:
    return Q.unmapped_keys(H.partial_dv01(spark, tables_dir, run_date))


def missing_shock_tenors(spark: SparkSession, tables_dir: str | Tables,
                         run_date: str | dt.date | None = None) -> DataFrame:
    inp, li = _hedge(spark, tables_dir, run_date)
    return Q.missing_tenors(li.partial, inp.shocks)


def incomplete_loss_curves(spark: SparkSession, tables_dir: str | Tables,
                           run_date: str | dt.date | None = None) -> DataFrame:
    _, li = _hedge(spark, tables_dir, run_date)
    return H.incomplete_curves(li)


def shock_fallback_currencies(spark: SparkSession, tables_dir: str | Tables,
                              run_date: str | dt.date | None = None) -> DataFrame:
    _, li = _hedge(spark, tables_dir, run_date)
    return Q.shock_fallbacks(li.partial, li.shocks, li.avg)


def unmatched_gamma(spark: SparkSession, tables_dir: str | Tables,
                    run_date: str | dt.date | None = None) -> DataFrame:
    _, li = _hedge(spark, tables_dir, run_date)
    return Q.unmatched_gamma(li.partial, li.hierarchy, li.gamma)


def lookup_key_repeats(spark: SparkSession, tables_dir: str | Tables,
                       run_date: str | dt.date | None = None) -> DataFrame:
    """Lookup keys repeated within the slices the hedge job reads."""
    inp = H.read_hedge_inputs(spark, tables_dir, run_date)

    def s(c):
        return c.cast("string")

    parts = [
        Q.key_repeats("portfolio_map", inp.portfolio_map,
                      [clean_code("program_code"), s(int_text("legal_id")),
                       clean_code("security_currency")]),
        Q.key_repeats("hierarchy", inp.hierarchy,
                      [normalize_name("lowest_level_portfolio_name"), s(F.col("reporting_date_key"))]),
        Q.key_repeats("fx", inp.fx, [clean_code("code")]),
        Q.key_repeats("shocks", inp.shocks,
                      [clean_code("currency"), F.format_string("%.6f", F.round("tenor", 6)),
                       s(F.col("scenario"))]),
        Q.key_repeats("avg_shocks", inp.avg_shocks,
                      [clean_code("currency"), s(int_text("scenario", "bigint"))]),
        Q.key_repeats("gamma", inp.gamma,
                      [normalize_name("gtd_tam_segment"), clean_code("currency_code")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class _Padded(Tables):
    """The tables with a null column for every expected one that they lack."""

    def __init__(self, source: Tables):
        super().__init__(source.spark, source.root)
        self.source = source

    def read(self, name: str) -> DataFrame:
        df = self.source.read(name)
        dates = {BUSINESS_DATE.get(name), "date", "calendar_date", "previous_quarter_end_date"}
        types = {"ingestion_ts": "timestamp_ntz", "reporting_date_key": "int", "member_key": "bigint",
                 "forecast_seq": "int", "tenor": "double", "scenario": "bigint"} | dict.fromkeys(dates, "date")
        return df.withColumns({c: F.lit(None).cast(types.get(c, "string"))
                               for c in Q.missing_columns(df, EXPECTED_COLUMNS[name])})


def input_contract_check(spark: SparkSession, tables_dir: str | Tables,
                         run_date: str | dt.date | None = None) -> DataFrame:
    """Everything that makes an input of the hedge or forecast job unusable: missing columns, empty
    slices, exposure feeds without tenor columns.  Each feed and file part is a slice of its own.

    The findings are returned and never stop the check; the jobs themselves stop on theirs.  A slice
    isn't called empty if the column that selects it is missing.  If the calendar can't be read, the
    other slices have no dates, and only their columns are judged."""
    t = tables(spark, tables_dir)
    missing = {name: Q.missing_columns(t.read(name), columns) for name, columns in EXPECTED_COLUMNS.items()}
    padded = _Padded(t)
    calendar = newest_load(padded.dim_members, F.col("dimension") == "date")
    parts = {name: [name] for name in EXPECTED_COLUMNS}
    parts["dv01_exposures"] = [f"dv01_exposures:{feed}" for feed in H.FEEDS]
    parts["gam_sensitivities"] = ["gam_sensitivities:part 1", "gam_sensitivities:part 2"]
    findings = [(part, "missing_column", c) for name in parts for part in parts[name] for c in missing[name]]
    if not tenor_columns(t.dv01_exposures):
        findings += [(part, "no_tenor_columns", "") for part in parts["dv01_exposures"]]

    slices = {"dim_members": calendar}
    if not calendar.isEmpty():
        hedged = H.read_hedge_inputs(spark, padded, run_date)
        forecast = FC.read_forecast_inputs(spark, padded, run_date)
        slices |= {f"dv01_exposures:{feed}": hedged.exposures.where(F.col("feed") == feed) for feed in H.FEEDS}
        slices |= {f"gam_sensitivities:{part}": df for part, df in forecast.parts.items()}
        slices |= {"portfolio_map": hedged.portfolio_map, "portfolio_hierarchy": hedged.hierarchy,
                   "fx_rates": hedged.fx, "ear_shocks": hedged.shocks, "avg_shocks": hedged.avg_shocks,
                   "ir_gamma": hedged.gamma, "ref_weights": forecast.weights, "stress_sizes": forecast.stress}
        curves = {"today": forecast.curves_today, "base": forecast.curves_base}
    else:
        curves = {}
    selecting = {"ingestion_ts", "feed", "source_file", "dimension", *BUSINESS_DATE.values()}
    selecting_fx = {"ingestion_ts", "date"}
    unjudged = {name for name, lacking in missing.items()
                if set(lacking) & (selecting_fx if name == "fx_rates" else selecting)}
    empty = Q.empty_slices({**slices, **{f"par_curves:{k}": df for k, df in curves.items()}})
    findings += sorted({("par_curves" if n.startswith("par_curves") else n, "empty_slice", "")
                        for n in empty if n.split(":")[0] not in unjudged})
    return spark.createDataFrame(findings, "input_name string, finding string, detail string")


# ---------------------------------------------------------------- forecast-side checks

def scenario_labels(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Every distinct sensitivity scenario label, parsed, with its row count."""
    s = tables(spark, tables_dir).gam_sensitivities.where(F.col("scenario_name").isNotNull())
    g = s.groupBy("scenario_name").agg(F.count(F.lit(1)).alias("rows"))
    c = F.col("scenario_name")
    return g.select("scenario_name", shock_bp(c).alias("sensitivity"),
                    max_tenor(c).alias("max_tenor"), scenario_kind(c).alias("scenario_type"),
                    c.isin(*MODEL_SCENARIOS).alias("accepted"), "rows")


def average_stress_by_currency(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    return FC.average_stress_by_currency(spark, tables_dir)


def segment_assignment(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Segment, rule and weight tier each hierarchy portfolio uses for blending."""
    t = tables(spark, tables_dir)
    # Any rating's weight makes a segment the portfolio's own.
    w = latest_period(t.ref_weights, "reporting_date").withColumnRenamed("liability_segment_name", "segment")
    seg = FC.assign_tiers(FC.portfolio_segments(newest_load(t.portfolio_hierarchy)), w)
    return seg.select("lowest_level_portfolio_name", "currency_code", "raw_segment", "segment",
                      "rule", "tier")


def portfolio_curve_weights(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    t = tables(spark, tables_dir)
    return FC.portfolio_weights(newest_load(t.portfolio_hierarchy),
                                latest_period(t.ref_weights, "reporting_date"))


def unweighted_portfolios(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hierarchy portfolios without a currency or without any reference weights."""
    t = tables(spark, tables_dir)
    h = newest_load(t.portfolio_hierarchy)
    pairs = h.select("lowest_level_portfolio_name", "target_currency_name").distinct()
    seg = segment_assignment(spark, t).groupBy("lowest_level_portfolio_name", "currency_code").agg(
        F.max(F.col("tier") != "none").alias("_weighted"))
    j = pairs.join(seg, (pairs["lowest_level_portfolio_name"] == seg["lowest_level_portfolio_name"])
                   & (pairs["target_currency_name"] == seg["currency_code"]), "left")
    reason = (F.when(pairs["target_currency_name"].isNull(), F.lit("no_currency"))
              .when(~F.col("_weighted"), F.lit("no_weights")))
    return j.select(pairs["lowest_level_portfolio_name"], pairs["target_currency_name"],
                    reason.alias("reason")).where(F.col("reason").isNotNull())


def vanished_curve_points(spark: SparkSession, tables_dir: str | Tables,
                          run_date: str | dt.date | None = None,
                          forecast_date: str | dt.date | None = None) -> DataFrame:
    """Curve points present on only one of the forecast date and the quarter end."""
    inp = FC.read_forecast_inputs(spark, tables_dir, run_date, forecast_date)
    k = list(C.CURVE_KEYS)
    a = inp.curves_today.select(*k).distinct().withColumn("_a", F.lit(True))
    b = inp.curves_base.select(*k).distinct().withColumn("_b", F.lit(True))
    j = a.join(b, k, "full")
    return j.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        *k, F.when(F.col("_a"), F.lit("forecast_date")).otherwise(F.lit("quarter_end")
                                                                   ).alias("present_on"))


def curve_moves_history(spark: SparkSession, tables_dir: str | Tables,
                        run_date: str | dt.date | None = None) -> DataFrame:
    """Moves against the quarter end for every curve date after it, in one plan: each
    date at its newest load joined to the quarter end's newest load."""
    t = tables(spark, tables_dir)
    q = resolve_context(t.dim_members, run_date).quarter_end
    c = t.par_curves
    later = newest_load_per(c, ["reporting_date"], F.col("reporting_date") > F.lit(q))
    return C.snapshot_diff(later, newest_load(c, F.col("reporting_date") == F.lit(q)),
                           by=["reporting_date"])


def grid_reconciliation_gap(spark: SparkSession, tables_dir: str | Tables,
                            run_date: str | dt.date | None = None) -> DataFrame:
    """How far the grid's +-200 bp buckets miss the observed parallel results."""
    run = FC.ForecastRun(spark, tables_dir, run_date=run_date, validate=False)
    mi = run.model_inputs()
    grid = C.sensitivity_grid(mi, FC.GROUP)
    g = list(FC.GROUP)
    sums = grid.groupBy(*g).agg(F.sum("v_m200").alias("_m"), F.sum("v_p200").alias("_p"))
    par = (C.parse_labels(mi).where((F.col("scenario_type") == "RF") & F.col("max_tenor").isNull())
           .groupBy(*g).agg(F.max(F.when(F.col("shock") == -200, F.col("amount"))).alias("_pm"),
                            F.max(F.when(F.col("shock") == 200, F.col("amount"))).alias("_pp")))
    j = join_on_keys(sums, par, g, "left")
    rows = F.array(
        F.struct(F.lit(-200).alias("shock"), F.col("_m").alias("bucket_sum"),
                 F.coalesce("_pm", F.lit(0.0)).alias("parallel")),
        F.struct(F.lit(200).alias("shock"), F.col("_p").alias("bucket_sum"),
                 F.coalesce("_pp", F.lit(0.0)).alias("parallel")))
    return j.select(*g, F.inline(rows)).withColumn("gap", F.col("bucket_sum") - F.col("parallel"))


def sensitivity_profile(spark: SparkSession, tables_dir: str | Tables,
                        run_date: str | dt.date | None = None,
                        ladder: tuple[int, ...] = tuple(range(-300, 301, 25))) -> DataFrame:
    """The natural spline of every grid row evaluated on a ladder of rate moves."""
    grid = FC.sensitivity_grid(spark, tables_dir, run_date)
    x = F.col("shock_bp").cast("double")
    vals = [F.col(v) for v in C.GRID_COLUMNS]
    m = S.moment_columns(vals)
    mcols = [f"_m{i}" for i in range(len(m))]
    g = grid.withColumns(dict(zip(mcols, m))).withColumn(
        "shock_bp", F.explode(F.array(*[F.lit(v) for v in ladder])))
    return g.select(*FC.GROUP, "tenor", "shock_bp",
                    S.evaluate(x, vals, [F.col(c) for c in mcols]).alias("value"))


def dropped_model_portfolios(spark: SparkSession, tables_dir: str | Tables,
                             run_date: str | dt.date | None = None) -> DataFrame:
    """Grid portfolios with no exactly matching blended move, and whether a
    normalized-name match exists."""
    run = FC.ForecastRun(spark, tables_dir, run_date=run_date, validate=False)
    grid = run.sensitivity_grid().select("lowest_level_portfolio_name", "currency_code").distinct()
    b = run.blended_moves().select(F.col("lowest_level_portfolio_name").alias("_bp"),
                                   F.col("currency_code").alias("_bc")).distinct()
    miss = grid.join(b, (F.col("lowest_level_portfolio_name") == F.col("_bp"))
                     & (F.col("currency_code") == F.col("_bc")), "left_anti")
    bn = b.select(normalize_name("_bp").alias("_bn"), "_bc").distinct().withColumn("_hit", F.lit(True))
    j = miss.join(bn, (normalize_name("lowest_level_portfolio_name") == F.col("_bn"))
                  & (F.col("currency_code") == F.col("_bc")), "left")
    return j.select("lowest_level_portfolio_name", "currency_code",
                    F.coalesce("_hit", F.lit(False)).alias("normalized_match"))


def portfolio_name_variants(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Normalized portfolio names spelled more than one way across three inputs."""
    t = tables(spark, tables_dir)
    names = None
    for name in ("portfolio_map", "portfolio_hierarchy", "gam_sensitivities"):
        n = t.read(name).select("lowest_level_portfolio_name")
        names = n if names is None else names.unionByName(n)
    d = names.where(F.col("lowest_level_portfolio_name").isNotNull()).distinct()
    g = d.groupBy(normalize_name("lowest_level_portfolio_name").alias("normalized_name")).agg(
        F.array_sort(F.collect_list("lowest_level_portfolio_name")).alias("spellings"))
    return g.select("normalized_name", "spellings",
                    F.size("spellings").cast("int").alias("n_spellings")).where(
        F.col("n_spellings") >= 2)



def portfolio_name_suggestions(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Portfolio names without a match because of a typing slip, with the names probably meant.

    The mapping and the sensitivities are checked against the hierarchy, and the hierarchy against
    the portfolio dimension.  Another number means another portfolio, so only names with the same
    digits are compared."""
    t = tables(spark, tables_dir)
    hierarchy = newest_load(t.portfolio_hierarchy)
    members = newest_load(t.dim_members, F.col("dimension") == "lowest_level_portfolio").select(
        F.col("member_name").alias("lowest_level_portfolio_name"))
    checks = {"portfolio_map": (newest_load(t.portfolio_map), hierarchy),
              "gam_sensitivities": (latest_per_part_sensitivities(spark, t), hierarchy),
              "portfolio_hierarchy": (hierarchy, members)}

    def names(side: int) -> DataFrame:
        parts = [pair[side].select(F.lit(source).alias("source"),
                                      normalize_name("lowest_level_portfolio_name").alias("name"))
                 for source, pair in checks.items()]
        return reduce(DataFrame.union, parts).where("name != ''").distinct().withColumn(
            "scope", F.struct("source", F.regexp_replace("name", "[^0-9]", "").alias("digits")))

    offered = names(1)
    unmatched = names(0).join(offered, ["source", "name"], "left_anti")
    return nearest_names(unmatched, offered).select("scope.source", "name", "suggestion", "distance")
