"""Daily economic-capital forecast.

How curves moved since the quarter end, blended per portfolio with reference-portfolio
weights, revalues each portfolio's quarter-end sensitivity grid through a cubic spline;
the -50 bp result, scaled by the average stress size, is the interest-rate EC down
forecast.

Stages (each can be saved as one audited load of its own table):
``curve_moves`` -> ``blended_moves``; ``model_inputs`` -> ``sensitivity_grid``; both ->
``interpolated_impacts`` -> ``forecast_sensitivities`` -> ``daily_capital``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import moment, parse_iso_date
from tidemark.functions.scenarios import MODEL_SCENARIOS
from tidemark.functions.text import (classify_contains, clean_code, default_if_blank,
                                     normalize_name, recode)
from tidemark.operators import curves as C
from tidemark.operators import quality as Q
from tidemark.plans.context import RunContext, resolve_context
from tidemark.plans.hedge import fx_snapshot
from tidemark.sources import sinks
from tidemark.sources.snapshots import (latest_per_part, latest_period, newest_load,
                                        newest_load_per)
from tidemark.sources.tables import EXPECTED_COLUMNS, Tables, TablesAsOf, tables

KEY = ("country_name", "lowest_level_portfolio_name", "tax_indicator_name",
       "balance_sheet_component_name", "ifrs_earnings_component_name", "currency_code",
       "product_type_name")
GROUP = (*KEY, "forecast_type", "model_input")

# Configured segment overrides: portfolio name -> liability segment.
SEGMENT_OVERRIDES = {"ISLAND SURPLUS": "USD Risk Free"}
# The overrides tried out by the what-if forecast.
WHAT_IF_OVERRIDES = {"ISLAND SURPLUS": "USD Par", "PENSION RISK TRANSFER": "CAD Risk Free"}

# Accepted (tax indicator, balance-sheet component, earnings component) combinations.
COMPONENT_COMBINATIONS = (
    ("Pre-Tax, Pre-MI", "Net Impact", "P&L"),
    ("Pre-Tax, Pre-MI", "Net Impact", "OCI"),
    ("Pre-Tax, Pre-MI", "Net Impact", "Impacts absorbed by CSM"),
    ("Pre-Tax, Pre-MI", "Liabilities Detail", "RA"),
)
# Earnings component -> model input; anything else is "Modco BE".
MODEL_INPUT_BY_COMPONENT = {"P&L": "Gross BE", "OCI": "Gross RA",
                            "Impacts absorbed by CSM": "Gross Excess CoG"}
DEFAULT_MODEL_INPUT = "Modco BE"
FORECAST_TYPE = "Net"
# Interpolation category by substring of the lower-cased model input, first match wins.
CATEGORY_RULES = ((" be", "BE"), (" ra", "RA"), (" cog", "COG"))
# Rating label the weights use for BB.
RATING_ALIASES = {"BIG": "BB"}
STRESS_SCENARIO = "FC"
CAPITAL_SHOCK_BP = 50.0
SCENARIO_UP, SCENARIO_DOWN = "RF +50bps", "RF -50bps"

STAGES = ("curve_moves", "blended_moves", "model_inputs", "sensitivity_grid",
          "interpolated_impacts", "forecast_sensitivities", "daily_capital")


def sensitivity_part():
    """File part of a sensitivity row by its source file name (case-sensitive)."""
    f = F.col("source_file")
    return F.when(f.contains("part 1"), F.lit("part 1")).when(f.contains("part 2"),
                                                                F.lit("part 2"))


@dataclass(frozen=True)
class ForecastInputs:
    context: RunContext
    forecast_date: dt.date
    curves_today: DataFrame
    curves_base: DataFrame
    weights: DataFrame
    hierarchy: DataFrame
    sensitivities: DataFrame
    stress: DataFrame
    parts: dict = field(default_factory=dict)


def read_forecast_inputs(spark: SparkSession, tables_dir: str | Tables,
                         run_date: str | dt.date | None = None,
                         forecast_date: str | dt.date | None = None) -> ForecastInputs:
    """Resolve dates and slice the six inputs at their newest loads: curves at the
    forecast date (default: the newest curve date) and at the quarter end, weights at
    their newest date, each sensitivity part at its own newest date, the hierarchy and
    stress sizes at their newest load."""
    t = tables(spark, tables_dir)
    ctx = resolve_context(t.dim_members, run_date)
    fd = parse_iso_date(forecast_date)
    if fd is None:
        fd = t.par_curves.agg(F.max("reporting_date")).collect()[0][0]
    curves = t.par_curves
    sens = latest_per_part(t.gam_sensitivities, sensitivity_part(), "reporting_date")
    return ForecastInputs(
        context=ctx, forecast_date=fd,
        curves_today=newest_load(curves, F.col("reporting_date") == F.lit(fd)),
        curves_base=newest_load(curves, F.col("reporting_date") == F.lit(ctx.quarter_end)),
        weights=latest_period(t.ref_weights, "reporting_date"),
        hierarchy=newest_load(t.portfolio_hierarchy),
        sensitivities=sens,
        stress=newest_load(t.stress_sizes),
        parts={p: sens.where(F.col("part") == p) for p in ("part 1", "part 2")})


def validate_forecast_inputs(inp: ForecastInputs) -> None:
    problems = []
    for name, df, table in (("par_curves", inp.curves_today, "par_curves"),
                            ("ref_weights", inp.weights, "ref_weights"),
                            ("portfolio_hierarchy", inp.hierarchy, "portfolio_hierarchy"),
                            ("gam_sensitivities", inp.sensitivities, "gam_sensitivities"),
                            ("stress_sizes", inp.stress, "stress_sizes")):
        problems += Q.missing_columns(df, EXPECTED_COLUMNS[table])
    if problems:
        raise ValueError(f"forecast inputs lack columns: {problems}")
    Q.require_nonempty({"par_curves@forecast_date": inp.curves_today,
                        "par_curves@quarter_end": inp.curves_base,
                        "ref_weights": inp.weights, "portfolio_hierarchy": inp.hierarchy,
                        "gam_sensitivities:part 1": inp.parts["part 1"],
                        "gam_sensitivities:part 2": inp.parts["part 2"],
                        "stress_sizes": inp.stress})


# ---------------------------------------------------------------- stage computations

def curve_moves_of(inp: ForecastInputs) -> DataFrame:
    return C.snapshot_diff(inp.curves_today, inp.curves_base)


def portfolio_segments(hierarchy: DataFrame,
                       overrides: Mapping[str, str] = SEGMENT_OVERRIDES) -> DataFrame:
    """Distinct (portfolio, currency, raw segment) with a currency, and the segment used
    for blending with the rule that chose it; ``overrides`` maps portfolios to segments."""
    p = (hierarchy.where(F.col("target_currency_name").isNotNull())
         .select("lowest_level_portfolio_name",
                 F.col("target_currency_name").alias("currency_code"),
                 F.col("liability_segment_name").alias("raw_segment")).distinct())
    name = F.col("lowest_level_portfolio_name")
    risk_free = F.concat(F.col("currency_code"), F.lit(" Risk Free"))
    override = recode(name, overrides) if overrides else F.lit(None).cast("string")
    blank = default_if_blank(F.col("raw_segment"), F.lit(None).cast("string"))
    return p.withColumns({
        "segment": F.coalesce(override, blank, risk_free),
        "rule": F.when(override.isNotNull(), F.lit("override"))
                 .when(blank.isNotNull(), F.lit("hierarchy"))
                 .otherwise(F.lit("risk_free_default"))})


def clean_weights(weights: DataFrame) -> DataFrame:
    """(segment, currency, tenor, rating, weight): ratings cleaned and aliased, only the
    six blending ratings, weights rounded to 6 places and repeated points summed."""
    rating = clean_code("curve_name")
    for src, dst in RATING_ALIASES.items():
        rating = F.when(rating == src, F.lit(dst)).otherwise(rating)
    return (weights.select(F.col("liability_segment_name").alias("segment"), "currency_code",
                           "tenor", rating.alias("rating"),
                           F.round("refportvalue", 6).alias("weight"))
            .where(F.col("rating").isin(*C.RATINGS))
            .groupBy("segment", "currency_code", "tenor", "rating")
            .agg(F.sum("weight").alias("weight")))


def assign_tiers(segments: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``tier`` (own / risk_free / none) and ``weight_segment`` to each portfolio."""
    own = weights.select(F.col("segment").alias("_s"), F.col("currency_code").alias("_c")
                         ).distinct()
    rf = weights.select(F.col("segment").alias("_r")).distinct()
    risk_free = F.concat(F.col("currency_code"), F.lit(" Risk Free"))
    j = (segments.join(own, (F.col("segment") == F.col("_s"))
                       & (F.col("currency_code") == F.col("_c")), "left")
         .withColumn("_rfseg", risk_free)
         .join(rf, F.col("_rfseg") == F.col("_r"), "left"))
    tier = (F.when(F.col("_s").isNotNull(), F.lit("own"))
            .when(F.col("_r").isNotNull(), F.lit("risk_free")).otherwise(F.lit("none")))
    wseg = F.when(F.col("_s").isNotNull(), F.col("segment")).when(F.col("_r").isNotNull(),
                                                                   F.col("_rfseg"))
    return j.withColumns({"tier": tier, "weight_segment": wseg}).drop("_s", "_c", "_r", "_rfseg")


def portfolio_weights(hierarchy: DataFrame, weights: DataFrame,
                      overrides: Mapping[str, str] = SEGMENT_OVERRIDES) -> DataFrame:
    """Weight per (portfolio, currency, tenor, rating) used by blending; all six
    ratings per tenor that has any weight, gaps 0."""
    w = clean_weights(weights)
    tiers = assign_tiers(portfolio_segments(hierarchy, overrides), w).where(F.col("tier") != "none")
    chosen = tiers.select("lowest_level_portfolio_name", "currency_code", "weight_segment",
                          "tier").distinct()
    wk = w.withColumnRenamed("currency_code", "_wc")
    own = chosen.where(F.col("tier") == "own").join(
        wk, (F.col("weight_segment") == F.col("segment")) & (F.col("currency_code") == F.col("_wc")))
    rf = chosen.where(F.col("tier") == "risk_free").join(
        wk, F.col("weight_segment") == F.col("segment"))
    pw = own.unionByName(rf)
    # The own tier matches (segment, currency); the fallback tier the segment name alone.
    cells = pw.groupBy("lowest_level_portfolio_name", "currency_code", "tenor", "rating").agg(
        F.sum("weight").alias("weight"))
    tenors = cells.select("lowest_level_portfolio_name", "currency_code", "tenor").distinct()
    grid = tenors.withColumn("rating", F.explode(F.array(*[F.lit(r) for r in C.RATINGS])))
    return (grid.join(cells, ["lowest_level_portfolio_name", "currency_code", "tenor", "rating"],
                      "left")
            .withColumn("weight", F.coalesce("weight", F.lit(0.0))))


def blended_moves_of(inp: ForecastInputs, moves: DataFrame, other_rate: float = 0.0,
                     overrides: Mapping[str, str] = SEGMENT_OVERRIDES) -> DataFrame:
    return C.blend_spreads(moves, portfolio_weights(inp.hierarchy, inp.weights, overrides),
                           other_rate=other_rate)


def model_inputs_of(inp: ForecastInputs) -> DataFrame:
    s = inp.sensitivities.where(F.col("scenario_name").isin(*MODEL_SCENARIOS))
    combo = None
    for tax, bs, earn in COMPONENT_COMBINATIONS:
        c = ((F.col("tax_indicator_name") == tax) & (F.col("balance_sheet_component_name") == bs)
             & (F.col("ifrs_earnings_component_name") == earn))
        combo = c if combo is None else combo | c
    s = s.where(combo).withColumns({
        "model_input": recode(F.col("ifrs_earnings_component_name"), MODEL_INPUT_BY_COMPONENT,
                              F.lit(DEFAULT_MODEL_INPUT)),
        "forecast_type": F.lit(FORECAST_TYPE),
        "_pk": normalize_name("lowest_level_portfolio_name")})
    h = inp.hierarchy.select(normalize_name("lowest_level_portfolio_name").alias("_pk"),
                             F.col("target_currency_name").alias("currency_code"),
                             "product_type_name")
    return (s.join(h, "_pk", "inner")
            .select("country_name", "lowest_level_portfolio_name", "tax_indicator_name",
                    "balance_sheet_component_name", "ifrs_earnings_component_name",
                    "currency_code", "product_type_name", "forecast_type", "model_input",
                    "scenario_name", "amount")
            .distinct())


def revalued_grid(grid: DataFrame, blended: DataFrame, at: Mapping[str, str],
                  boundary: str = "natural", normalize_keys: bool = False,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Grid rows that have a blended move, revalued through their spline: ``at`` maps each new
    column to the column of ``blended`` that holds the rate move."""
    b = blended.select(*by, F.col("lowest_level_portfolio_name").alias("_bp"),
                       F.col("currency_code").alias("_bc"), F.col("tenor").alias("_bt"),
                       *at.values())
    if normalize_keys:
        name_match = normalize_name("lowest_level_portfolio_name") == normalize_name("_bp")
    else:
        name_match = F.col("lowest_level_portfolio_name") == F.col("_bp")
    j = grid.join(b, name_match & (F.col("currency_code") == F.col("_bc"))
                  & (F.col("tenor").cast("double") == F.col("_bt")), "inner")
    j = C.spline_revalue(j, {new: F.col(move) for new, move in at.items()}, boundary=boundary)
    return j.withColumns({"balance_sheet_component_name": F.lit("Net"),
                          "ifrs_earnings_component_name": F.lit("OCI")})


def interpolated_impacts_of(grid: DataFrame, blended: DataFrame, boundary: str = "natural",
                            normalize_keys: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    j = revalued_grid(grid, blended, {"_ib": "total_rate_change_base",
                                      "_id": "total_rate_change_down50",
                                      "_iu": "total_rate_change_up50"}, boundary, normalize_keys, by)
    j = j.withColumn("interp_category", classify_contains(F.col("model_input"), CATEGORY_RULES))
    return (j.groupBy(*by, *KEY, "interp_category", "tenor")
            .agg(F.sum("_ib").alias("interp_base"), F.sum("_id").alias("interp_down50"),
                 F.sum("_iu").alias("interp_up50")))


def quantize(c, precision: int = 28, scale: int = 15):
    """Round half away from zero to ``scale`` places as ``decimal(precision, scale)``;
    null gives 0; a value too large raises (ANSI cast)."""
    d = F.round(c.cast("decimal(38,18)"), scale).cast(f"decimal({precision},{scale})")
    return F.coalesce(d, F.lit(0).cast(f"decimal({precision},{scale})"))


def forecast_sensitivities_of(impacts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    s = impacts.groupBy(*by, *KEY).agg(F.sum("interp_base").alias("_b"),
                                  F.sum("interp_up50").alias("_u"),
                                  F.sum("interp_down50").alias("_d"))
    rows = F.array(F.struct(F.lit(SCENARIO_UP).alias("scenario"),
                            (F.col("_u") - F.col("_b")).alias("_x")),
                   F.struct(F.lit(SCENARIO_DOWN).alias("scenario"),
                            (F.col("_d") - F.col("_b")).alias("_x")))
    return s.select(*by, *KEY, F.inline(rows)).select(*by, *KEY, "scenario",
                                                       quantize(F.col("_x")).alias("amount"))


def average_stress(stress: DataFrame) -> DataFrame:
    """Mean stress in bp per currency over rows with is_urr false and scenario 'FC'."""
    return (stress.where((F.col("is_urr") == F.lit(False))
                         & (F.col("scenario") == STRESS_SCENARIO))
            .groupBy("currency")
            .agg(F.avg("shocks_bps").alias("avg_shocks_bps"),
                 F.count(F.lit(1)).alias("rows")))


def daily_capital_of(inp: ForecastInputs, sens: DataFrame, by: tuple[str, ...] = ()
                     ) -> DataFrame:
    down = sens.where(F.col("scenario") == SCENARIO_DOWN)
    avg = average_stress(inp.stress).select(F.col("currency").alias("_sc"), "avg_shocks_bps")
    j = down.join(F.broadcast(avg), F.col("currency_code") == F.col("_sc"), "left")
    ec = (-F.col("amount").cast("double") * F.abs(F.col("avg_shocks_bps"))
          / F.lit(CAPITAL_SHOCK_BP))
    fdate = F.col("forecast_date") if "forecast_date" in by else F.lit(inp.forecast_date)
    return j.select(*KEY, F.coalesce(ec, F.lit(0.0)).alias("ir_ec_down"),
                    fdate.alias("forecast_date"),
                    F.lit(inp.context.quarter_end).alias("reporting_date"),
                    F.lit(inp.context.run_date).alias("run_date"))


def dated_capital(inp: ForecastInputs, grid: DataFrame, moves: DataFrame,
                  dates: list[dt.date]) -> DataFrame:
    """The forecast of several ``dates`` in one plan; ``moves`` has a ``forecast_date``."""
    by = ("forecast_date",)
    weights = portfolio_weights(inp.hierarchy, inp.weights).withColumn(
        "forecast_date", F.explode(F.array(*[F.lit(d) for d in sorted(dates)])))
    imp = interpolated_impacts_of(grid, C.blend_spreads(moves, weights, by=by), by=by)
    return daily_capital_of(inp, forecast_sensitivities_of(imp, by=by), by=by)


def capital_change(old: DataFrame, new: DataFrame, old_name: str, new_name: str,
                   keys: tuple[str, ...] = KEY) -> DataFrame:
    """The capital of two forecasts per key, null where one lacks the key, and its change."""
    none = F.lit(None).cast("double")
    both = old.select(*keys, F.col("ir_ec_down").alias(old_name), none.alias(new_name)).unionByName(
        new.select(*keys, none.alias(old_name), F.col("ir_ec_down").alias(new_name)))
    return both.groupBy(*keys).agg(F.max(old_name).alias(old_name), F.max(new_name).alias(new_name)
                                   ).withColumn("change", F.round(F.col(new_name) - F.col(old_name), 2))


# ---------------------------------------------------------------- the run

class StopRequested(Exception):
    """Raised by a run asked to stop after a given stage."""


@dataclass
class ForecastRun:
    """One run of the forecast for a run date and forecast date.

    With ``stage_dir`` set, every stage result is written as one load of
    ``<stage_dir>/<stage>`` (stamped ``ingestion_ts``, ``reporting_date``, ``run_date``)
    and the next stage reads that load back, so each stage's lineage starts at a saved
    table.  ``resume=True`` reuses the loads that an earlier, stopped run of the same
    run key completed (recorded in ``<stage_dir>/_manifest``) and recomputes the rest.
    """
    spark: SparkSession
    tables_dir: str | Tables
    run_date: str | dt.date | None = None
    forecast_date: str | dt.date | None = None
    decumulate: str = "prefix_sum"
    extrapolate: str = "as_written"
    boundary: str = "natural"
    normalize_keys: bool = False
    stage_dir: str | None = None
    load_ts: dt.datetime | None = None
    resume: bool = False
    stop_after: str | None = None
    validate: bool = True
    other_rate: float = 0.0
    segment_overrides: Mapping[str, str] = field(default_factory=lambda: SEGMENT_OVERRIDES)

    def __post_init__(self):
        self.inputs = read_forecast_inputs(self.spark, self.tables_dir, self.run_date,
                                           self.forecast_date)
        if self.validate:
            validate_forecast_inputs(self.inputs)
        if self.stage_dir and self.load_ts is None:
            self.load_ts = dt.datetime.now()
        self._done = self._completed() if (self.stage_dir and self.resume) else {}

    @cached_property
    def input_loads(self) -> str:
        """The load times of all inputs: a stage saved from other loads is not reused."""
        i = self.inputs
        newest = [df.agg(F.max("ingestion_ts").cast("string").alias("t")).select(F.lit(n).alias("n"), "t")
                  for n, df in enumerate((i.curves_today, i.curves_base, i.weights, i.hierarchy,
                                          i.parts["part 1"], i.parts["part 2"], i.stress))]
        return "|".join(str(r["t"]) for r in sorted(reduce(DataFrame.unionByName, newest).collect()))

    @cached_property
    def run_key(self) -> str:
        i = self.inputs
        return (f"{i.context.run_date}|{i.forecast_date}|{self.decumulate}|{self.extrapolate}"
                f"|{self.boundary}|{self.normalize_keys}|{self.other_rate}"
                f"|{sorted(self.segment_overrides.items())}|{self.input_loads}")

    def _manifest(self) -> str:
        return f"{self.stage_dir}/_manifest"

    def _completed(self) -> dict[str, dt.datetime]:
        m = sinks.read_or_none(self.spark, self._manifest())
        if m is None:
            return {}
        rows = (m.where(F.col("run_key") == self.run_key).groupBy("stage")
                .agg(F.max("load_ts").alias("load_ts")).collect())
        return {r["stage"]: r["load_ts"] for r in rows}

    def _stage(self, name: str, compute) -> DataFrame:
        if not self.stage_dir:
            out = compute()
        else:
            path = f"{self.stage_dir}/{name}"
            ts = self._done.get(name)
            if ts is None:
                ts = self.load_ts
                sinks.write_load(compute(), path, ts,
                                 {"reporting_date": F.lit(self.inputs.context.quarter_end),
                                  "run_date": F.lit(self.inputs.context.run_date)})
                (self.spark.createDataFrame([(self.run_key, name, ts)],
                                            "run_key string, stage string, load_ts timestamp_ntz")
                 .write.mode("append").parquet(self._manifest()))
            saved = self.spark.read.parquet(path)
            out = (saved.where(F.col("ingestion_ts") == moment(ts))
                   .drop("ingestion_ts", "reporting_date", "run_date", sinks.LOAD_PARTITION)
                   if name != "daily_capital" else
                   saved.where(F.col("ingestion_ts") == moment(ts))
                   .drop("ingestion_ts", sinks.LOAD_PARTITION))
        if self.stop_after == name:
            raise StopRequested(name)
        return out

    def curve_moves(self) -> DataFrame:
        return self._stage("curve_moves", lambda: curve_moves_of(self.inputs))

    def blended_moves(self) -> DataFrame:
        moves = self.curve_moves()
        return self._stage("blended_moves", lambda: blended_moves_of(
            self.inputs, moves, self.other_rate, self.segment_overrides))

    def model_inputs(self) -> DataFrame:
        return self._stage("model_inputs", lambda: model_inputs_of(self.inputs))

    def sensitivity_grid(self) -> DataFrame:
        mi = self.model_inputs()
        return self._stage("sensitivity_grid", lambda: C.sensitivity_grid(
            mi, GROUP, self.decumulate, self.extrapolate))

    def interpolated_impacts(self) -> DataFrame:
        blended = self.blended_moves()
        grid = self.sensitivity_grid()
        return self._stage("interpolated_impacts", lambda: interpolated_impacts_of(
            grid, blended, self.boundary, self.normalize_keys))

    def forecast_sensitivities(self) -> DataFrame:
        imp = self.interpolated_impacts()
        return self._stage("forecast_sensitivities", lambda: forecast_sensitivities_of(imp))

    def daily_capital(self) -> DataFrame:
        sens = self.forecast_sensitivities()
        return self._stage("daily_capital", lambda: daily_capital_of(self.inputs, sens))


# ---------------------------------------------------------------- jobs

def _run(spark, tables_dir, **kw) -> ForecastRun:
    return ForecastRun(spark, tables_dir, **kw)


def forecast_inputs(spark: SparkSession, tables_dir: str | Tables,
                    run_date: str | dt.date | None = None,
                    forecast_date: str | dt.date | None = None) -> DataFrame:
    """Inventory of the validated forecast slices: input, business date, load, rows."""
    inp = read_forecast_inputs(spark, tables_dir, run_date, forecast_date)
    validate_forecast_inputs(inp)
    parts = []
    for name, df, dcol in (("par_curves@forecast_date", inp.curves_today, "reporting_date"),
                           ("par_curves@quarter_end", inp.curves_base, "reporting_date"),
                           ("ref_weights", inp.weights, "reporting_date"),
                           ("portfolio_hierarchy", inp.hierarchy, None),
                           ("gam_sensitivities:part 1", inp.parts["part 1"], "reporting_date"),
                           ("gam_sensitivities:part 2", inp.parts["part 2"], "reporting_date"),
                           ("stress_sizes", inp.stress, None)):
        day = F.col(dcol) if dcol else F.lit(None).cast("date")
        parts.append(df.groupBy(day.alias("business_date"), "ingestion_ts")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("input_name"), "business_date", "ingestion_ts",
                             "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stage_dir(spark, stage_dir, write, name):
    if not write:
        return None
    return stage_dir or sinks.workspace(spark, name)


def curve_moves(spark: SparkSession, tables_dir: str | Tables,
                run_date: str | dt.date | None = None,
                forecast_date: str | dt.date | None = None,
                stage_dir: str | None = None, write: bool = True) -> DataFrame:
    """Par-curve moves in bp between the forecast date and the quarter end; saved as one
    audited load of its stage table unless ``write=False``."""
    return _run(spark, tables_dir, run_date=run_date, forecast_date=forecast_date,
                stage_dir=_stage_dir(spark, stage_dir, write, "curve-moves"),
                validate=False).curve_moves()


def blended_moves(spark: SparkSession, tables_dir: str | Tables,
                  run_date: str | dt.date | None = None,
                  forecast_date: str | dt.date | None = None,
                  stage_dir: str | None = None, write: bool = True, other_rate: float = 0.0,
                  segment_overrides: Mapping[str, str] = SEGMENT_OVERRIDES) -> DataFrame:
    """Risk-free plus weighted spread move per portfolio, currency and tenor.  ``other_rate``
    (bp) is added to every move; ``segment_overrides`` maps portfolios to segments."""
    return _run(spark, tables_dir, run_date=run_date, forecast_date=forecast_date,
                other_rate=other_rate, segment_overrides=segment_overrides,
                stage_dir=_stage_dir(spark, stage_dir, write, "blended-moves"),
                validate=False).blended_moves()


def model_inputs(spark: SparkSession, tables_dir: str | Tables,
                 run_date: str | dt.date | None = None,
                 stage_dir: str | None = None, write: bool = True) -> DataFrame:
    """Model-ready sensitivities of the latest submission, keyed to the hierarchy."""
    return _run(spark, tables_dir, run_date=run_date, validate=False,
                stage_dir=_stage_dir(spark, stage_dir, write, "model-inputs")).model_inputs()


def sensitivity_grid(spark: SparkSession, tables_dir: str | Tables,
                     run_date: str | dt.date | None = None,
                     stage_dir: str | None = None, write: bool = True) -> DataFrame:
    """The seven-shock grid per key, model input and tenor bucket, as written."""
    return _run(spark, tables_dir, run_date=run_date, validate=False,
                stage_dir=_stage_dir(spark, stage_dir, write, "sensitivity-grid")
                ).sensitivity_grid()


def sensitivity_grid_reconciled(spark: SparkSession, tables_dir: str | Tables,
                                run_date: str | dt.date | None = None) -> DataFrame:
    """The grid with true bucket differences and a reconciling +-200 bp rescaling."""
    return _run(spark, tables_dir, run_date=run_date, decumulate="lag",
                extrapolate="reconciled", validate=False).sensitivity_grid()


def interpolated_impacts(spark: SparkSession, tables_dir: str | Tables,
                         run_date: str | dt.date | None = None,
                         forecast_date: str | dt.date | None = None,
                         stage_dir: str | None = None, write: bool = True) -> DataFrame:
    """Spline-interpolated value impact of today's blended moves (natural spline)."""
    return _run(spark, tables_dir, run_date=run_date, forecast_date=forecast_date,
                stage_dir=_stage_dir(spark, stage_dir, write, "interpolated-impacts"),
                validate=False).interpolated_impacts()


def interpolated_impacts_not_a_knot(spark: SparkSession, tables_dir: str | Tables,
                                    run_date: str | dt.date | None = None,
                                    forecast_date: str | dt.date | None = None) -> DataFrame:
    """Interpolated impacts with a not-a-knot spline."""
    return _run(spark, tables_dir, run_date=run_date, forecast_date=forecast_date,
                boundary="not-a-knot", validate=False).interpolated_impacts()


def forecast_sensitivities(spark: SparkSession, tables_dir: str | Tables,
                           run_date: str | dt.date | None = None,
                           forecast_date: str | dt.date | None = None,
                           stage_dir: str | None = None, write: bool = True) -> DataFrame:
    """Value change per key for the +50 and -50 bp scenarios against the base move."""
    return _run(spark, tables_dir, run_date=run_date, forecast_date=forecast_date,
                stage_dir=_stage_dir(spark, stage_dir, write, "forecast-sensitivities"),
                validate=False).forecast_sensitivities()


def daily_capital_forecast(spark: SparkSession, tables_dir: str | Tables,
                           run_date: str | dt.date | None = None,
                           forecast_date: str | dt.date | None = None,
                           stage_dir: str | None = None, write: bool = True,
                           load_ts: dt.datetime | None = None) -> DataFrame:
    """The daily IR EC down forecast per portfolio key.  Writes the seven stage tables
    (into a fresh folder under the shared folder unless ``stage_dir`` is given)."""
    if write and stage_dir is None:
        stage_dir = sinks.workspace(spark, "daily-capital")
    return _run(spark, tables_dir, run_date=run_date, forecast_date=forecast_date,
                stage_dir=stage_dir if write else None, load_ts=load_ts).daily_capital()


def daily_capital_forecast_reconciled(spark: SparkSession, tables_dir: str | Tables,
                                      run_date: str | dt.date | None = None,
                                      forecast_date: str | dt.date | None = None,
                                      stage_dir: str | None = None, write: bool = True
                                      ) -> DataFrame:
    """The forecast computed from the reconciled grid."""
    if write and stage_dir is None:
        stage_dir = sinks.workspace(spark, "daily-capital-reconciled")
    return _run(spark, tables_dir, run_date=run_date, forecast_date=forecast_date,
                decumulate="lag", extrapolate="reconciled",
                stage_dir=stage_dir if write else None).daily_capital()


def daily_capital_forecast_normalized_keys(spark: SparkSession, tables_dir: str | Tables,
                                           run_date: str | dt.date | None = None,
                                           forecast_date: str | dt.date | None = None
                                           ) -> DataFrame:
    """The forecast with grid-to-move matching on normalized portfolio names."""
    return _run(spark, tables_dir, run_date=run_date, forecast_date=forecast_date,
                normalize_keys=True).daily_capital()


def daily_capital_forecast_restart(spark: SparkSession, tables_dir: str | Tables,
                                   run_date: str | dt.date | None = None,
                                   stage_dir: str | None = None,
                                   stopped_after: str = "sensitivity_grid") -> DataFrame:
    """Run the forecast, stop it after ``stopped_after``, then start it again for the same
    run date: completed stage loads are reused, the rest are written as newer loads."""
    stage_dir = stage_dir or sinks.workspace(spark, "daily-capital-restart")
    try:
        _run(spark, tables_dir, run_date=run_date, stage_dir=stage_dir,
             stop_after=stopped_after).daily_capital()
    except StopRequested:
        pass
    return _run(spark, tables_dir, run_date=run_date, stage_dir=stage_dir,
                resume=True).daily_capital()


def write_audited_stages(spark: SparkSession, tables_dir: str | Tables,
                         run_date: str | dt.date | None = None,
                         stage_dir: str | None = None) -> DataFrame:
    """Run the forecast writing every stage as one audited load; returns, per stage
    table, the load written with its row count and audit dates."""
    stage_dir = stage_dir or sinks.workspace(spark, "stages")
    run = _run(spark, tables_dir, run_date=run_date, stage_dir=stage_dir)
    run.daily_capital()
    parts = []
    for name in STAGES:
        t = newest_load(spark.read.parquet(f"{stage_dir}/{name}"))
        parts.append(t.groupBy("ingestion_ts", "reporting_date", "run_date")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("stage"), "ingestion_ts", "reporting_date",
                             "run_date", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def average_stress_by_currency(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Average stress size per currency from the newest stress load."""
    a = average_stress(newest_load(tables(spark, tables_dir).stress_sizes))
    return a.select("currency", "avg_shocks_bps", F.abs("avg_shocks_bps").alias(
        "abs_avg_shocks_bps"), "rows")


def capital_by_currency(spark: SparkSession, tables_dir: str | Tables,
                        run_date: str | dt.date | None = None) -> DataFrame:
    """The forecast rolled up per currency."""
    d = _run(spark, tables_dir, run_date=run_date).daily_capital()
    return d.groupBy("currency_code").agg(
        F.sum("ir_ec_down").alias("ir_ec_down"),
        F.countDistinct("lowest_level_portfolio_name").alias("portfolios"),
        F.count(F.lit(1)).alias("rows"))


def capital_report(spark: SparkSession, tables_dir: str | Tables,
                   run_date: str | dt.date | None = None) -> DataFrame:
    """The capital forecast in base currency by country, product and portfolio, with the subtotals of
    every choice of these columns and the grand total.  ``by_country`` and the like tell a subtotal
    from a null name; ``unconverted`` counts the forecasts without an exchange rate, which add 0."""
    t = tables(spark, tables_dir)
    fx = fx_snapshot(spark, t, run_date=run_date).withColumnRenamed("code", "_code")
    capital = daily_capital_forecast(spark, t, run_date=run_date)
    levels = {"country": "country_name", "product": "product_type_name", "portfolio": "lowest_level_portfolio_name"}
    return (capital.join(fx, clean_code("currency_code") == F.col("_code"), "left")
            .cube(*levels.values())
            .agg(*[(F.grouping(column) == 0).alias(f"by_{name}") for name, column in levels.items()],
                 F.sum(F.coalesce(F.col("ir_ec_down") * F.col("fx_rate"), F.lit(0.0))).alias("capital"),
                 F.count_if(F.col("fx_rate").isNull()).alias("unconverted"))
            .select(*[f"by_{name}" for name in levels], *levels.values(), "capital", "unconverted"))


def daily_capital_backfill(spark: SparkSession, tables_dir: str | Tables,
                           run_date: str | dt.date | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """The forecast for every curve date after the quarter end, in one plan: the
    date-independent grid is built once and revalued under each date's blended moves,
    with the forecast date carried as a key column.  The table at ``output_dir`` (a fresh
    one by default) is partitioned by forecast date; a rerun replaces the dates it has."""
    from tidemark.plans.diagnostics import curve_moves_history
    t = tables(spark, tables_dir)
    run = ForecastRun(spark, t, run_date=run_date, validate=False)
    inp = run.inputs
    moves = curve_moves_history(spark, t, run_date).withColumnRenamed("reporting_date",
                                                                      "forecast_date")
    dates = [r[0] for r in moves.select("forecast_date").distinct().collect()]
    out = dated_capital(inp, run.sensitivity_grid(), moves, dates)
    path = output_dir or sinks.workspace(spark, "daily-capital-backfill")
    sinks.replace_partitions(out, path, "forecast_date", covers=dates)
    saved = spark.read.schema(out.schema).parquet(path).select(*out.columns)
    return saved.where(F.col("forecast_date").isin(dates))


def capital_day_over_day(spark: SparkSession, tables_dir: str | Tables,
                         run_date: str | dt.date | None = None) -> DataFrame:
    """Change of the forecast per key between consecutive forecast dates it has."""
    from pyspark.sql import Window
    b = daily_capital_backfill(spark, tables_dir, run_date)
    w = Window.partitionBy(*KEY).orderBy("forecast_date")
    out = b.select(*KEY, "forecast_date", "ir_ec_down",
                   F.lag("forecast_date").over(w).alias("previous_date"),
                   F.lag("ir_ec_down").over(w).alias("previous_ir_ec_down"))
    return out.where(F.col("previous_date").isNotNull()).select(
        *KEY, "forecast_date", "previous_date", "ir_ec_down", "previous_ir_ec_down",
        (F.col("ir_ec_down") - F.col("previous_ir_ec_down")).alias("change"))


def value_change_by_driver(spark: SparkSession, tables_dir: str | Tables,
                           run_date: str | dt.date | None = None) -> DataFrame:
    """How much each portfolio's value moved since the quarter end, split into risk-free rates
    and credit spreads; what both do jointly counts as spreads."""
    run = _run(spark, tables_dir, run_date=run_date)
    moved = revalued_grid(run.sensitivity_grid(), run.blended_moves(),
                          {"_all": "total_rate_change_base", "_rates": "other_rf"})
    return moved.groupBy(*KEY).agg(F.sum("_all").alias("value_change"),
                                   F.sum("_rates").alias("rate_effect")).withColumn(
        "spread_effect", F.round(F.col("value_change") - F.col("rate_effect"), 2))


def capital_assumption_impact(spark: SparkSession, tables_dir: str | Tables,
                              run_date: str | dt.date | None = None, other_rate: float = 25,
                              segment_overrides: Mapping[str, str] = WHAT_IF_OVERRIDES) -> DataFrame:
    """What a constant rate change (whole basis points; a fraction is cut off) and other
    segment overrides would do to the forecast."""
    run = _run(spark, tables_dir, run_date=run_date)
    sinks.shared_dir(spark)
    grid = run.sensitivity_grid().checkpoint()
    moves = run.curve_moves().checkpoint()

    def capital(**assumptions) -> DataFrame:
        blended = blended_moves_of(run.inputs, moves, **assumptions)
        return daily_capital_of(run.inputs, forecast_sensitivities_of(
            interpolated_impacts_of(grid, blended)))

    return capital_change(capital(), capital(other_rate=other_rate, overrides=segment_overrides),
                          "ir_ec_down", "what_if_ir_ec_down")


def capital_revision_history(spark: SparkSession, tables_dir: str | Tables,
                             run_date: str | dt.date | None = None) -> DataFrame:
    """How far each date's forecast was revised by inputs that came after the date's first
    curves.  Dates that could see the same loads of the other inputs share one plan."""
    t = tables(spark, tables_dir)
    q = F.lit(resolve_context(t.dim_members, run_date).quarter_end)
    day = F.col("reporting_date")
    first_loads = {r[0]: r[1] for r in t.par_curves.where(day > q).groupBy("reporting_date")
                   .agg(F.min("ingestion_ts")).collect()}
    others = [t.par_curves.where(day == q), t.ref_weights, t.portfolio_hierarchy,
              t.gam_sensitivities, t.stress_sizes]
    loads = [r[0] for r in reduce(DataFrame.union, [o.select("ingestion_ts") for o in others])
             .where(F.col("ingestion_ts").isNotNull()).distinct().collect()]
    sharing: dict[int, list[dt.date]] = {}
    for date, moment in first_loads.items():
        sharing.setdefault(sum(load <= moment for load in loads), []).append(date)
    keys = ("forecast_date", *KEY)
    latest = daily_capital_backfill(spark, t, run_date)
    first = latest.limit(0)
    for dates in sharing.values():
        run = _run(spark, TablesAsOf(t, first_loads[dates[0]]), run_date=run_date,
                   forecast_date=dates[0], validate=False)
        i = run.inputs
        if Q.empty_slices({"curves": i.curves_base, "weights": i.weights, "hierarchy": i.hierarchy,
                           "sensitivities": i.sensitivities, "stress": i.stress}):
            continue
        curves = newest_load_per(t.par_curves, ["reporting_date"], day.isin(dates), earliest=True)
        moves = C.snapshot_diff(curves, i.curves_base, by=["reporting_date"]).withColumnRenamed(
            "reporting_date", "forecast_date")
        # Saved one by one, so that the plan does not grow with the number of restatements.
        first = first.unionByName(dated_capital(i, run.sensitivity_grid(), moves, dates).checkpoint())
    return capital_change(first, latest, "first_ir_ec_down", "ir_ec_down", keys)
