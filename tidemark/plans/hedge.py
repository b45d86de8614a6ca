"""Hedge-ineffectiveness job.

Rate exposures per tenor (three feeds) are converted to after-tax base-currency DV01,
revalued under every shock scenario of the quarter end, summed per currency and
scenario, and reduced to the 95th-percentile loss per currency.

Stages: ``hedge_inputs`` -> ``partial_dv01`` -> ``portfolio_losses`` ->
``reporting_losses`` -> ``hedge_ineffectiveness``.  ``reporting_losses`` does not need
the position-level loss rows: losses are linear in exposure, so it revalues exposure
summed per (currency, holding, tenor) and adds the convexity term once per liability
group that matched a shock, which keeps its cost independent of the number of
positions.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import first_of_next_month_py, quarter_end_before
from tidemark.functions.text import clean_code, int_text, normalize_name
from tidemark.operators import lookups as L
from tidemark.operators import quality as Q
from tidemark.operators.percentiles import (kth_per_measure, kth_smallest, nearest_rank,
                                            percentile_of_products, rank_from_top)
from tidemark.operators.reshape import join_on_keys, tenor_columns, unpivot_tenors
from tidemark.operators.scenarios import (convexity_term, dot_shock, leg_totals, pair_with_scenarios,
                                          shock_rows, tenor_cells, tenor_profile)
from tidemark.plans.context import RunContext, resolve_context
from tidemark.sources import sinks
from tidemark.sources.snapshots import newest_load, newest_load_per
from tidemark.sources.tables import EXPECTED_COLUMNS, Tables, tables

log = logging.getLogger(__name__)

MEASURES = ("liab_linear", "liab_gamma", "liab_total", "bond", "bank", "total")
LOSS_KEYS = ("security_currency", "asset_holding", "lowest_level_portfolio_name", "legal_id")
POSITION_KEYS = ("program_code", "legal_id", "security_currency", "tenor")
PERCENTILE = "0.95"
HOLDINGS = ("liability", "bond", "bank")
FEEDS = ("fixed_income", "derivatives", "liabilities")


@dataclass(frozen=True)
class HedgeInputs:
    """The eight input slices of one quarter, each at its newest load."""
    quarter_end: dt.date
    feed_date: dt.date
    exposures: DataFrame
    portfolio_map: DataFrame
    hierarchy: DataFrame
    fx: DataFrame
    shocks: DataFrame
    avg_shocks: DataFrame
    gamma: DataFrame
    context: RunContext | None = None


def read_hedge_inputs(spark: SparkSession, tables_dir: str | Tables,
                      run_date: str | dt.date | None = None,
                      quarter_end: dt.date | None = None) -> HedgeInputs:
    """Resolve the run-date context (unless ``quarter_end`` is given) and slice the
    inputs: feeds at the first day after the quarter end (newest load per feed), FX,
    shocks, average shocks and gamma at the quarter end, mapping and hierarchy at their
    newest load."""
    t = tables(spark, tables_dir)
    ctx = None
    if quarter_end is None:
        ctx = resolve_context(t.dim_members, run_date)
        quarter_end = ctx.quarter_end
    feed_date = first_of_next_month_py(quarter_end)
    q = F.lit(quarter_end)
    return HedgeInputs(
        quarter_end=quarter_end, feed_date=feed_date,
        exposures=newest_load_per(t.dv01_exposures, ["feed"],
                                  F.col("inception_date") == F.lit(feed_date)),
        portfolio_map=newest_load(t.portfolio_map),
        hierarchy=newest_load(t.portfolio_hierarchy),
        fx=newest_load(t.fx_rates, F.col("date") == q),
        shocks=newest_load(t.ear_shocks, F.col("effective_date") == q),
        avg_shocks=newest_load(t.avg_shocks, F.col("reporting_date") == q),
        gamma=newest_load(t.ir_gamma, F.col("reporting_date") == q),
        context=ctx)


def hedge_inputs(spark: SparkSession, tables_dir: str | Tables,
                 run_date: str | dt.date | None = None) -> DataFrame:
    """Inventory of the slices the hedge job reads: one row per input with its business
    date, load time and row count."""
    inp = read_hedge_inputs(spark, tables_dir, run_date)
    parts = []
    for name, df, day in (("dv01_exposures", inp.exposures, inp.feed_date),
                          ("portfolio_map", inp.portfolio_map, None),
                          ("portfolio_hierarchy", inp.hierarchy, None),
                          ("fx_rates", inp.fx, inp.quarter_end),
                          ("ear_shocks", inp.shocks, inp.quarter_end),
                          ("avg_shocks", inp.avg_shocks, inp.quarter_end),
                          ("ir_gamma", inp.gamma, inp.quarter_end)):
        feed = F.col("feed") if name == "dv01_exposures" else F.lit(None).cast("string")
        parts.append(df.groupBy(feed.alias("feed"), "ingestion_ts")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("input_name"), "feed",
                             F.lit(day).cast("date").alias("business_date"),
                             "ingestion_ts", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- exposure stages

def clean_dv01_rows(exposures: DataFrame) -> DataFrame:
    """Exposure rows reshaped to one row per position and tenor with cleaned codes."""
    if not tenor_columns(exposures):
        raise ValueError("exposure feed has no dv01_<n>m tenor columns")
    return unpivot_tenors(
        exposures,
        ["feed", "inception_date", "ingestion_ts",
         clean_code("program_code").alias("program_code"),
         int_text("legal_id").alias("legal_id"),
         clean_code("security_currency").alias("security_currency")])


def dv01_long(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Every exposure row of every load, one row per tenor column (nulls kept)."""
    return clean_dv01_rows(tables(spark, tables_dir).dv01_exposures)


def current_hierarchy(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Current hierarchy row per normalized portfolio name, from the newest load."""
    return L.current_hierarchy(newest_load(tables(spark, tables_dir).portfolio_hierarchy))


def fx_snapshot(spark: SparkSession, tables_dir: str | Tables,
                quarter_end: dt.date | None = None,
                run_date: str | dt.date | None = None) -> DataFrame:
    """Closing FX rate to CAD per currency at the quarter end."""
    t = tables(spark, tables_dir)
    q = quarter_end or resolve_context(t.dim_members, run_date).quarter_end
    return L.fx_lookup(spark, newest_load(t.fx_rates, F.col("date") == F.lit(q)))


def compute_partial_dv01(spark: SparkSession, inp: HedgeInputs) -> DataFrame:
    """After-tax base-currency DV01 per (program, legal id, currency, tenor)."""
    # Summed per position before its tenors become rows.
    keys = [clean_code("program_code").alias("program_code"), int_text("legal_id").alias("legal_id"),
            clean_code("security_currency").alias("security_currency")]
    summed = inp.exposures.groupBy(*keys).agg(
        *[F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c)
          for c, _ in tenor_columns(inp.exposures)])
    positions = unpivot_tenors(summed, POSITION_KEYS[:3], "total_dv01")
    hier = L.current_hierarchy(inp.hierarchy).select("portfolio_key", "tax_rate")
    fx = L.fx_lookup(spark, inp.fx).withColumnRenamed("code", "security_currency")
    out = (positions
           .join(L.portfolio_lookup(inp.portfolio_map),
                 ["program_code", "legal_id", "security_currency"], "left")
           .withColumn("portfolio_key", normalize_name("lowest_level_portfolio_name"))
           .join(hier, "portfolio_key", "left")
           .join(fx, "security_currency", "left"))
    return out.select(
        *POSITION_KEYS, L.holding(F.col("program_code")).alias("asset_holding"),
        "lowest_level_portfolio_name", "total_dv01", "fx_rate", "tax_rate",
        F.coalesce(F.col("total_dv01") * F.col("fx_rate") * (F.lit(1.0) - F.col("tax_rate")),
                   F.lit(0.0)).alias("partial_dv01"))


def validate_hedge_inputs(inp: HedgeInputs) -> None:
    """Stop before any work if a slice is empty or lacks columns."""
    if not tenor_columns(inp.exposures):
        raise ValueError("exposure feed has no dv01_<n>m tenor columns")
    slices = {"dv01_exposures": inp.exposures, "portfolio_map": inp.portfolio_map,
              "portfolio_hierarchy": inp.hierarchy, "fx_rates": inp.fx, "ear_shocks": inp.shocks,
              "avg_shocks": inp.avg_shocks, "ir_gamma": inp.gamma}
    lacking = {name: missing for name, df in slices.items()
               if (missing := Q.missing_columns(df, EXPECTED_COLUMNS[name]))}
    if lacking:
        raise ValueError(f"hedge inputs lack columns: {lacking}")
    exposures = slices.pop("dv01_exposures")
    Q.require_nonempty({f"dv01_exposures:{f}": exposures.where(F.col("feed") == f) for f in FEEDS} | slices)


def partial_dv01(spark: SparkSession, tables_dir: str | Tables,
                 run_date: str | dt.date | None = None) -> DataFrame:
    inp = read_hedge_inputs(spark, tables_dir, run_date)
    validate_hedge_inputs(inp)
    return compute_partial_dv01(spark, inp)


def exposure_by_currency_tenor(spark: SparkSession, tables_dir: str | Tables,
                               run_date: str | dt.date | None = None) -> DataFrame:
    """After-tax DV01 profile per currency, holding and tenor."""
    p = partial_dv01(spark, tables_dir, run_date)
    return (p.groupBy("security_currency", "asset_holding", "tenor")
            .agg(F.sum("partial_dv01").alias("partial_dv01"),
                 F.sum("total_dv01").alias("total_dv01"),
                 F.count(F.lit(1)).alias("positions")))


def exposure_by_portfolio(spark: SparkSession, tables_dir: str | Tables,
                          run_date: str | dt.date | None = None) -> DataFrame:
    """After-tax DV01 per portfolio, currency and tenor."""
    p = partial_dv01(spark, tables_dir, run_date)
    return (p.groupBy("lowest_level_portfolio_name", "security_currency", "tenor")
            .agg(F.sum("partial_dv01").alias("partial_dv01"),
                 F.countDistinct("legal_id").alias("legal_entities")))


# ---------------------------------------------------------------- scenario stages

@dataclass(frozen=True)
class LossInputs:
    """Keyed shock-side inputs and the exposure, ready for revaluation."""
    partial: DataFrame
    shocks: DataFrame          # (currency, tenor, scenario, shock)
    avg: DataFrame             # (currency, scenario, avg_shock)
    gamma: DataFrame           # (gamma_name, currency, gamma)
    hierarchy: DataFrame       # current hierarchy rows
    gamma_level: str


def loss_inputs(spark: SparkSession, inp: HedgeInputs, gamma_level: str = "segment",
                materialize: bool = True) -> LossInputs:
    partial = compute_partial_dv01(spark, inp)
    if materialize:
        # Several consumers (size check, losses, diagnostics) read the exposure; a
        # reliable checkpoint in the shared folder also cuts its lineage.
        sinks.shared_dir(spark)
        partial = partial.checkpoint()
    return LossInputs(partial, L.shock_keyed(inp.shocks), L.avg_shock_keyed(inp.avg_shocks),
                      L.gamma_keyed(inp.gamma, gamma_level), L.current_hierarchy(inp.hierarchy),
                      gamma_level)


def _with_gamma(groups: DataFrame, li: LossInputs) -> DataFrame:
    """Attach each position group's gamma (default 0) by its portfolio and currency."""
    g = li.gamma
    if li.gamma_level == "segment":
        seg = li.hierarchy.select("portfolio_key",
                                  normalize_name("tam_segment_name").alias("_segment"))
        groups = (groups.withColumn("portfolio_key",
                                    normalize_name("lowest_level_portfolio_name"))
                  .join(seg, "portfolio_key", "left").drop("portfolio_key"))
        name = F.col("_segment")
    else:
        groups = groups.withColumn("_segment", F.col("lowest_level_portfolio_name"))
        name = F.col("_segment")
    joined = groups.join(g, (name == g["gamma_name"])
                         & (groups["security_currency"] == g["currency"]), "left")
    return joined.drop("gamma_name", "currency").withColumn(
        "gamma", F.coalesce(F.col("gamma"), F.lit(0.0)))


def _scenario_rows(li: LossInputs, profile: DataFrame, *also: str) -> DataFrame:
    """(shock_ccy, avg_ccy, scenario, shock_map, avg_shock) for every currency pair the
    profile needs, or pair and value of its columns ``also``; built from the shock cube,
    never broadcast."""
    pairs = profile.select("shock_ccy", "avg_ccy", *also).distinct()
    rows = shock_rows(li.shocks)
    rows = rows.join(F.broadcast(pairs), rows["currency"] == pairs["shock_ccy"], "inner")
    avg = li.avg.select(F.col("currency").alias("_ac"), F.col("scenario").alias("_as"),
                        "avg_shock")
    rows = rows.join(avg, (rows["avg_ccy"] == avg["_ac"]) & (rows["scenario"] == avg["_as"]),
                     "left")
    return rows.select("shock_ccy", "avg_ccy", *also, "scenario", "shock_map", "avg_shock")


def _resolve(profile: DataFrame, li: LossInputs) -> DataFrame:
    shock_ccys = li.shocks.select("currency").distinct()
    avg_ccys = li.avg.select("currency").distinct()
    profile = L.resolve_currency(profile, "security_currency", shock_ccys, "shock_ccy")
    return L.resolve_currency(profile, "security_currency", avg_ccys, "avg_ccy")


def _pair(profile: DataFrame, scen: DataFrame, *also: str) -> DataFrame:
    by = ("shock_ccy", "avg_ccy", *also)
    prof = profile.withColumn("_pk", F.concat_ws("|", *by)).drop(*also)
    scen = scen.withColumn("_sk", F.concat_ws("|", *by)).drop(*by)
    return pair_with_scenarios(prof, "_pk", scen, "_sk")


def _tenors(li: LossInputs) -> list[float]:
    """The exposure's tenors, as many as the feed has tenor columns."""
    return sorted(r[0] for r in li.partial.select(F.round("tenor", 6)).distinct().collect())


def loss_pairs(li: LossInputs) -> DataFrame:
    """Every position group paired with every matching scenario: one row per group and
    scenario with the linear loss, the matched tenor count and the convexity inputs.

    Pairs outnumber groups and scenarios by far, so all that depends on one side is settled
    before they meet.  Groups that hold the same tenors (``held``) share scenario rows, which
    keep the shocks at these tenors only and are left out if there are none."""
    groups = tenor_profile(li.partial, list(LOSS_KEYS), amount="partial_dv01")
    held = F.filter("entries", lambda e: e["amount"].isNotNull())
    profile = _resolve(_with_gamma(groups, li), li).withColumn(
        "held", F.concat_ws(",", F.array_sort(F.transform(held, lambda e: e["tenor"])).cast("array<string>")))
    scen = _scenario_rows(li, profile, "held").withColumn("shock_map", F.map_filter(
        "shock_map", lambda tenor, _: F.array_contains(F.split("held", ","), tenor.cast("string"))))
    tenors = _tenors(li)
    # Without nulls a pair takes half the time, but 0 times NaN or infinity would not be 0.
    finite = li.partial.where(~(F.abs("partial_dv01") < float("inf"))).isEmpty()
    no_shock = F.lit(0.0) if finite else None
    amounts = tenor_cells(F.map_from_entries("entries"), tenors, "_amount", F.lit(0.0))
    legs = [F.coalesce(F.col("asset_holding") == h, F.lit(False)).alias(f"is_{h}") for h in HOLDINGS]
    paired = _pair(
        profile.select(*LOSS_KEYS, *legs, "gamma", "shock_ccy", "avg_ccy", "held", *amounts),
        scen.select("shock_ccy", "avg_ccy", "held", "scenario", "avg_shock",
                    F.size("shock_map").alias("tenors_used"),
                    *tenor_cells(F.col("shock_map"), tenors, "_shock", no_shock))
        .where(F.col("tenors_used") > 0), "held")
    losses = [F.coalesce(F.col(f"_amount{i}") * F.col(f"_shock{i}"), F.lit(0.0)) for i in range(len(tenors))]
    linear = reduce(Column.__add__, losses, F.lit(0.0))  # from 0, so never -0
    return paired.select(*LOSS_KEYS, *[f"is_{h}" for h in HOLDINGS], "scenario", "gamma", "avg_shock",
                         "tenors_used", (F.lit(100.0) * linear).alias("linear"))


def losses_from_pairs(pairs: DataFrame) -> DataFrame:
    liab_linear, bond, bank = (F.when(F.col(f"is_{h}"), F.col("linear")) for h in HOLDINGS)
    liab_gamma = F.when(F.col("is_liability"), convexity_term(F.col("avg_shock"), F.col("gamma")))
    legs = leg_totals(liab_linear, liab_gamma, bond, bank)
    return pairs.select(*LOSS_KEYS, "scenario", *[legs[m].alias(m) for m in MEASURES])


def _portfolio_losses(spark, tables_dir, run_date, gamma_level) -> DataFrame:
    inp = read_hedge_inputs(spark, tables_dir, run_date)
    validate_hedge_inputs(inp)
    return losses_from_pairs(loss_pairs(loss_inputs(spark, inp, gamma_level)))


def portfolio_losses(spark: SparkSession, tables_dir: str | Tables,
                     run_date: str | dt.date | None = None) -> DataFrame:
    """Losses per currency, holding, portfolio, legal id and scenario; segment gamma."""
    return _portfolio_losses(spark, tables_dir, run_date, "segment")


def portfolio_losses_portfolio_gamma(spark: SparkSession, tables_dir: str | Tables,
                                     run_date: str | dt.date | None = None) -> DataFrame:
    """As ``portfolio_losses`` with gamma rows matched directly to portfolio names."""
    return _portfolio_losses(spark, tables_dir, run_date, "portfolio")


def summed_losses(li: LossInputs, by: tuple[str, ...] = ("security_currency",)) -> DataFrame:
    """Scenario loss per ``by`` (the currency, or it and the portfolio), revaluing exposure
    summed per (``by``, holding, tenor).  The convexity term is counted once per liability
    group that matched a shock at the scenario, as the position-level losses count it."""
    p = li.partial
    per_tenor = (p.groupBy(*by, "asset_holding", F.round("tenor", 6).alias("tenor"))
                 .agg(F.sum("partial_dv01").alias("amount")))
    entries = per_tenor.groupBy(*by).agg(
        F.collect_list(F.struct("asset_holding", "tenor", "amount")).alias("entries"))
    liab = tenor_profile(p.where(F.col("asset_holding") == "liability"), list(LOSS_KEYS),
                         amount="partial_dv01")
    liab = _with_gamma(liab, li)
    sigs = (liab.select(*by, "gamma",
                        F.array_sort(F.transform("entries", lambda e: e["tenor"])).alias("tenors"))
            .groupBy(*by, "tenors").agg(F.sum("gamma").alias("gamma"))
            .groupBy(*by)
            .agg(F.collect_list(F.struct("tenors", "gamma")).alias("signatures")))
    profile = _resolve(join_on_keys(entries, sigs, by, "left"), li)
    scen = _scenario_rows(li, profile)
    paired = _pair(profile, scen)
    m = F.col("shock_map")

    def leg(name: str):
        return F.lit(100.0) * dot_shock(
            F.filter("entries", lambda e: e["asset_holding"] == name), m)

    def has(t):
        return F.try_element_at(m, t).isNotNull()

    present = F.exists("entries", lambda e: has(e["tenor"]))
    gamma_sum = F.aggregate(
        F.filter(F.coalesce(F.col("signatures"), F.array()),
                 lambda s: F.exists(s["tenors"], has)),
        F.lit(0.0).cast("double"), lambda acc, s: acc + s["gamma"])
    liab_gamma = F.coalesce(convexity_term(F.col("avg_shock"), gamma_sum), F.lit(0.0))
    out = paired.where(present).select(
        *by, "scenario", leg("liability").alias("liab_linear"),
        liab_gamma.alias("liab_gamma"), leg("bond").alias("bond"), leg("bank").alias("bank"))
    return out.select(*by, "scenario", "liab_linear", "liab_gamma",
                      (F.col("liab_linear") + F.col("liab_gamma")).alias("liab_total"),
                      "bond", "bank",
                      (F.col("liab_linear") + F.col("liab_gamma") + F.col("bond")
                       + F.col("bank")).alias("total"))


def _reporting(spark, tables_dir, run_date, gamma_level, quarter_end=None,
               report: bool = False) -> DataFrame:
    inp = read_hedge_inputs(spark, tables_dir, run_date, quarter_end)
    validate_hedge_inputs(inp)
    li = loss_inputs(spark, inp, gamma_level)
    if report:
        report_hedge_diagnostics(spark, inp, li)
    return summed_losses(li)


def reporting_losses(spark: SparkSession, tables_dir: str | Tables,
                     run_date: str | dt.date | None = None) -> DataFrame:
    """Scenario loss per currency with totals derived again from the summed legs."""
    return _reporting(spark, tables_dir, run_date, "segment")


def report_hedge_diagnostics(spark: SparkSession, inp: HedgeInputs, li: LossInputs,
                             findings_dir: str | None = None, full: bool = False) -> str:
    """Save the findings on the inputs as tables in a folder, and return it: currencies that
    borrow USD shocks and exposure keys that lost their value; with ``full`` also liabilities
    without gamma, missing shock tenors and incomplete loss curves, after checking that the
    lookups kept the number of positions."""
    folder = findings_dir or sinks.workspace(spark, "hedge-findings")
    sinks.save_findings(Q.shock_fallbacks(li.partial, li.shocks, li.avg), folder, "shock_fallbacks")
    for r in spark.read.parquet(f"{folder}/shock_fallbacks").collect():  # as many as currencies
        log.warning("currency %s borrows %s %s%s", r["security_currency"], r["resolved_currency"],
                    r["input"], " (fallback also missing)" if r["fallback_missing"] else "")
    sinks.save_findings(Q.unmapped_keys(li.partial), folder, "unmapped_keys")
    if full:
        Q.require_same_count(clean_dv01_rows(inp.exposures).select(*POSITION_KEYS).distinct(),
                             li.partial, "the exposure")
        sinks.save_findings(Q.unmatched_gamma(li.partial, li.hierarchy, li.gamma, li.gamma_level),
                            folder, "unmatched_gamma")
        sinks.save_findings(Q.missing_tenors(li.partial, inp.shocks), folder, "missing_tenors")
        sinks.save_findings(incomplete_curves(li), folder, "incomplete_curves")
    return folder


def incomplete_curves(li: LossInputs) -> DataFrame:
    """Loss rows built from a number of tenors other than 0 and the exposure's distinct
    tenor count; unclassified holdings are not checked.  Groups that share their tenors are
    checked once per scenario, and only what falls short is brought back to the groups."""
    groups = tenor_profile(li.partial.where(F.col("asset_holding").isNotNull()), LOSS_KEYS,
                           amount="partial_dv01")
    groups = L.resolve_currency(groups, "security_currency", li.shocks.select("currency"),
                                "shock_ccy")
    groups = groups.select(*LOSS_KEYS, F.struct("shock_ccy", F.array_sort(
        F.transform("entries", lambda e: e["tenor"])).alias("tenors")).alias("curve"))
    curves = groups.select(F.col("curve").alias("short_curve"),
                           F.col("curve.shock_ccy").alias("shock_ccy")).distinct()
    used = F.size(F.filter("short_curve.tenors",
                           lambda t: F.try_element_at("shock_map", t).isNotNull()))
    expected = li.partial.select(F.countDistinct(F.round("tenor", 6))).scalar()
    short = (pair_with_scenarios(curves, "shock_ccy", shock_rows(li.shocks))
             .select("short_curve", "scenario", used.cast("bigint").alias("tenors_used"),
                     expected.cast("bigint").alias("expected"))
             .where((F.col("tenors_used") != 0) & (F.col("tenors_used") != F.col("expected")))
             .checkpoint())  # as few as scenarios; counted before they are paired
    return pair_with_scenarios(groups, "curve", short, "short_curve").select(
        *LOSS_KEYS, "scenario", "tenors_used", "expected")


# ---------------------------------------------------------------- percentile reports

def percentile_report(losses: DataFrame, by: list[str], measures=MEASURES,
                      p: str = PERCENTILE) -> DataFrame:
    """Per group, the nearest-rank ``p`` percentile of each measure independently, with
    n the group's distinct scenario count; 0 when a measure has fewer than k values."""
    n = losses.groupBy(*by).agg(F.countDistinct("scenario").alias("_n"))
    few = "lowest_level_portfolio_name" not in by  # else bounded by quarters and currency codes
    ranked = join_on_keys(losses, F.broadcast(n) if few else n, by).select(
        *by, *measures, nearest_rank(p, F.col("_n")).alias("_k"))
    vals = kth_per_measure(ranked, by, list(measures), "_k", few_groups=few)
    wide = vals.groupBy(*by).pivot("measure", list(measures)).agg(F.first("value"))
    out = join_on_keys(n.select(*by), wide, by, "left")
    return out.select(*by, *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in measures])


def _hedge_report(spark, tables_dir, run_date, gamma_level, report) -> DataFrame:
    rep = _reporting(spark, tables_dir, run_date, gamma_level, report=report).checkpoint()
    return percentile_report(rep, ["security_currency"]).orderBy("security_currency")


def hedge_ineffectiveness(spark: SparkSession, tables_dir: str | Tables,
                          run_date: str | dt.date | None = None, report: bool = True
                          ) -> DataFrame:
    """95th-percentile scenario loss per currency, gamma at segment level."""
    return _hedge_report(spark, tables_dir, run_date, "segment", report)


def hedge_ineffectiveness_portfolio_gamma(spark: SparkSession, tables_dir: str | Tables,
                                          run_date: str | dt.date | None = None,
                                          report: bool = True) -> DataFrame:
    """The report with gamma matched by portfolio name, after the full diagnostics."""
    inp = read_hedge_inputs(spark, tables_dir, run_date)
    validate_hedge_inputs(inp)
    li = loss_inputs(spark, inp, "portfolio")
    if report:
        report_hedge_diagnostics(spark, inp, li, full=True)
    rep = summed_losses(li).checkpoint()
    return percentile_report(rep, ["security_currency"]).orderBy("security_currency")


def hedge_ineffectiveness_by_quarter(spark: SparkSession, tables_dir: str | Tables
                                     ) -> DataFrame:
    """The report for every quarter end that has shocks."""
    t = tables(spark, tables_dir)
    quarters = [r[0] for r in t.ear_shocks.select("effective_date").distinct()
                .where(F.col("effective_date").isNotNull()).collect()]
    if not quarters:
        raise ValueError("no shock quarter ends")
    losses = {q: summed_losses(loss_inputs(spark, read_hedge_inputs(spark, t, quarter_end=q)))
              for q in sorted(quarters)}
    return percentile_report(labelled(losses, "quarter_end"), ["quarter_end", "security_currency"])


def labelled(losses: dict, label: str) -> DataFrame:
    """Several loss tables as one saved table, each with its key in column ``label``."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(key).alias(label), "*")
                                          for key, df in losses.items()]).checkpoint()


def hedge_loss_change_by_cause(spark: SparkSession, tables_dir: str | Tables,
                               run_date: str | dt.date | None = None) -> DataFrame:
    """Why each currency's percentile loss changed since the previous quarter.  The dated
    inputs move to the new quarter one after another (exposures, FX rates, shocks, gamma),
    and each effect is the change of the total that its move brings."""
    t = tables(spark, tables_dir)
    new = read_hedge_inputs(spark, t, run_date)
    validate_hedge_inputs(new)
    old = read_hedge_inputs(spark, t, quarter_end=quarter_end_before(new.quarter_end))
    before = loss_inputs(spark, old)
    exposures = loss_inputs(spark, replace(old, exposures=new.exposures))
    fx = loss_inputs(spark, replace(old, exposures=new.exposures, fx=new.fx))
    shocks = replace(fx, shocks=L.shock_keyed(new.shocks), avg=L.avg_shock_keyed(new.avg_shocks))
    gamma = replace(shocks, gamma=L.gamma_keyed(new.gamma, "segment"))
    moves = [before, exposures, fx, shocks, gamma]
    losses = labelled({i: summed_losses(li) for i, li in enumerate(moves)}, "step")
    report = percentile_report(losses, ["step", "security_currency"], measures=("total",))
    totals = report.groupBy("security_currency").agg(
        *[F.coalesce(F.max(F.when(F.col("step") == i, F.col("total"))), F.lit(0.0)).alias(f"_{i}")
          for i in range(len(moves))])
    effects = [F.round(F.col(f"_{i}") - F.col(f"_{i - 1}"), 2).alias(f"{name}_effect")
               for i, name in enumerate(("exposure", "fx", "shock", "gamma"), 1)]
    return totals.select("security_currency", F.col("_0").alias("previous_total"), *effects,
                         F.col("_4").alias("total"))


def diversified_hedge_loss(spark: SparkSession, tables_dir: str | Tables,
                           run_date: str | dt.date | None = None) -> DataFrame:
    """The percentile loss of all currencies together, per measure, and how much less it is
    than the sum of the currencies' own percentile losses."""
    rep = _reporting(spark, tables_dir, run_date, "segment").checkpoint()
    company = rep.groupBy(F.lit("company").alias("unit"), "scenario").agg(
        *[F.sum(m).alias(m) for m in MEASURES])
    together = percentile_report(company, ["unit"]).unpivot(
        ["unit"], list(MEASURES), "measure", "diversified_loss")
    alone = (percentile_report(rep, ["security_currency"])
             .unpivot(["security_currency"], list(MEASURES), "measure", "loss")
             .groupBy("measure").agg(F.sum("loss").alias("standalone_loss")))
    n = rep.select(F.countDistinct("scenario")).scalar()
    return alone.join(together, "measure").select(
        "measure", n.alias("scenarios"), "standalone_loss", "diversified_loss",
        F.round(F.col("standalone_loss") - F.col("diversified_loss"), 2).alias("diversification"))


def loss_percentile_levels(spark: SparkSession, tables_dir: str | Tables,
                           run_date: str | dt.date | None = None,
                           levels=("0.90", "0.95", "0.99", "0.995")) -> DataFrame:
    """Percentiles per currency at several confidence levels."""
    measures = ["liab_total", "bond", "bank", "total"]
    rep = _reporting(spark, tables_dir, run_date, "segment").checkpoint()
    n = rep.groupBy("security_currency").agg(F.countDistinct("scenario").alias("_n"))
    ranks = None
    for x in levels:
        part = n.select("security_currency", F.lit(float(x)).alias("level"),
                        nearest_rank(x, F.col("_n")).alias("_k"))
        ranks = part if ranks is None else ranks.unionByName(part)
    ranked = join_on_keys(rep, F.broadcast(ranks), ["security_currency"]).select(
        "security_currency", "level", "_k", *measures)
    vals = kth_per_measure(ranked, ["security_currency", "level"], measures, "_k", few_groups=True)
    wide = vals.groupBy("security_currency", "level").pivot("measure", measures).agg(
        F.first("value"))
    out = join_on_keys(ranks.select("security_currency", "level"), wide,
                       ["security_currency", "level"], "left")
    return out.select("security_currency", "level",
                      *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in measures])


def percentile_scenario(spark: SparkSession, tables_dir: str | Tables,
                        run_date: str | dt.date | None = None) -> DataFrame:
    """The scenario at the 95th-percentile total loss per currency (rows ordered by
    total, then scenario)."""
    return percentile_scenario_of(_reporting(spark, tables_dir, run_date, "segment").checkpoint())


def percentile_scenario_of(rep: DataFrame) -> DataFrame:
    """The percentile scenario and total of each currency of materialized scenario losses."""
    by = ["security_currency"]
    n = rep.groupBy(*by).agg(F.countDistinct("scenario").alias("_n"))
    ranked = join_on_keys(rep, F.broadcast(n), by).select(
        "security_currency", "scenario", "total",
        nearest_rank(PERCENTILE, F.col("_n")).alias("_k"))
    value = kth_smallest(ranked, by, "total", "_k", few_groups=True, tie="_kk").withColumnRenamed(
        "total", "_v").checkpoint()  # one row per currency
    at = join_on_keys(ranked, F.broadcast(value), by).where(F.col("total") == F.col("_v")).select(
        "security_currency", F.col("scenario").cast("double").alias("_s"), "_kk")
    pick = kth_smallest(at, by, "_s", "_kk", few_groups=True)
    out = join_on_keys(pick, F.broadcast(value), by)
    return out.select("security_currency", F.col("_s").cast("bigint").alias("scenario"),
                      F.col("_v").alias("total"))


def position_loss_contributions(spark: SparkSession, tables_dir: str | Tables,
                                run_date: str | dt.date | None = None) -> DataFrame:
    """What each position group adds to its currency's percentile scenario loss: the loss,
    its share of the currency's total and its rank.  Only the scenarios picked are revalued."""
    inp = read_hedge_inputs(spark, tables_dir, run_date)
    validate_hedge_inputs(inp)
    li = loss_inputs(spark, inp)
    pick = percentile_scenario_of(summed_losses(li).checkpoint()).checkpoint()
    scenarios = F.broadcast(pick.select("scenario").distinct())
    picked = replace(li, shocks=li.shocks.join(scenarios, "scenario", "left_semi"))
    rows = join_on_keys(losses_from_pairs(loss_pairs(picked)), F.broadcast(pick.withColumnRenamed(
        "total", "_total")), ["security_currency", "scenario"])
    loss = F.round(F.col("liab_linear") + F.col("liab_gamma") + F.col("bond") + F.col("bank"), 2)
    shares = rows.withColumn("loss", loss).select(
        *LOSS_KEYS, "scenario", "loss", F.try_divide("loss", "_total").alias("share")).checkpoint()
    return rank_from_top(shares, ["security_currency"], "loss", "loss_rank")


def approx_loss_percentile(spark: SparkSession, tables_dir: str | Tables,
                           run_date: str | dt.date | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate 95th-percentile total per currency from a mergeable sketch: rank
    error at most n / accuracy; the value is always one of the totals."""
    rep = _reporting(spark, tables_dir, run_date, "segment")
    return rep.groupBy("security_currency").agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.percentile_approx("total", float(PERCENTILE), accuracy).alias("total_p95"))


def portfolio_loss_percentile(spark: SparkSession, tables_dir: str | Tables,
                              run_date: str | dt.date | None = None) -> DataFrame:
    """95th-percentile total and liability total per currency and portfolio."""
    inp = read_hedge_inputs(spark, tables_dir, run_date)
    validate_hedge_inputs(inp)
    li = loss_inputs(spark, inp)
    by = ["security_currency", "lowest_level_portfolio_name"]
    tenors = _tenors(li)
    h, liability = F.col("asset_holding"), F.col("asset_holding") == "liability"

    def amounts(held: Column) -> Column:
        return F.array(*[F.lit(100.0) * F.sum(F.when(held & (F.round("tenor", 6) == t), F.col("partial_dv01"))
                                              .otherwise(0.0)) for t in tenors])

    # Every position has each tenor of the feed, so all its liability groups count in a scenario
    # with a shock at any of them.
    gamma = (_with_gamma(li.partial.where(liability).select(*LOSS_KEYS).distinct(), li)
             .groupBy(*by).agg(F.sum("gamma").alias("gamma")))
    profile = _resolve(join_on_keys(li.partial.groupBy(*by).agg(
        amounts(liability).alias("liab_total"),
        amounts(h.isin("liability", "bond", "bank")).alias("total")), gamma, by, "left"), li)
    key = F.concat_ws("|", "shock_ccy", "avg_ccy").alias("key")
    weights = profile.select(*by, key, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"),
                 F.concat(m, F.array(F.coalesce("gamma", F.lit(0.0)))).alias("weights"))
        for m in ("liab_total", "total")])))
    cells = [F.try_element_at("shock_map", F.lit(t)) for t in tenors]
    convexity = convexity_term(F.col("avg_shock"), F.lit(1.0))
    scenarios = _scenario_rows(li, profile).where(F.coalesce(*cells).isNotNull()).select(
        key, "scenario", F.array(*[F.coalesce(c, F.lit(0.0)) for c in [*cells, convexity]]).alias("factors"))
    found = percentile_of_products(weights.checkpoint(), scenarios, "key", PERCENTILE)
    return (found.groupBy(*by, F.col("n").alias("scenarios"))
            .pivot("measure", ["liab_total", "total"]).agg(F.first("value")))


def gamma_multiplicity(spark: SparkSession, tables_dir: str | Tables,
                       run_date: str | dt.date | None = None) -> DataFrame:
    """Portfolios whose non-zero gamma is counted once per legal entity."""
    inp = read_hedge_inputs(spark, tables_dir, run_date)
    li = loss_inputs(spark, inp, "segment")
    # A group counts if any of its tenors has a shock; currencies times tenors are few.
    tenors = L.resolve_currency(li.partial.where(F.col("asset_holding") == "liability"),
                                "security_currency", li.shocks.select("currency"), "shock_ccy")
    shocked = li.shocks.where(F.col("shock").isNotNull()).select(
        F.col("currency").alias("_c"), F.col("tenor").alias("_t")).distinct()
    groups = (tenors.join(F.broadcast(shocked), (F.col("shock_ccy") == F.col("_c"))
                          & (F.round("tenor", 6) == F.col("_t")), "left_semi")
              .select(*LOSS_KEYS).distinct())
    g = (_with_gamma(groups, li).groupBy("security_currency", "lowest_level_portfolio_name")
         .agg(F.countDistinct("legal_id").alias("legal_entities"), F.max("gamma").alias("gamma"))
         .where(F.col("gamma") != 0))
    return g.select("security_currency", "lowest_level_portfolio_name", "legal_entities",
                    "gamma", (F.col("gamma") * F.col("legal_entities")).alias("counted_gamma"))

