"""Repeated rows, repeated writes and checks that must be able to fail."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators import curves, quality
from tidemark.operators.percentiles import percentile_of_products
from tidemark.operators.scenarios import pair_with_scenarios
from tidemark.plans import diagnostics, forecast, hedge
from tidemark.sources import sinks
from tidemark.sources.snapshots import incremental_scan
from tidemark.sources.tables import Tables
from tidemark.streaming import curves as curve_stream

CURVE = "reporting_date date, ingestion_ts timestamp_ntz, currency_code string, curve_name string, tenor double, parcurvevalue double"
Q, D, TS = dt.date(2026, 3, 31), dt.date(2026, 4, 1), dt.datetime(2026, 4, 2)


def rows(df):
    return sorted(df.collect(), key=str)


class Replaced(Tables):
    """The test tables with some of them changed."""

    def __init__(self, spark, root, **changed):
        super().__init__(spark, root)
        self.changed = changed

    def read(self, name):
        df = super().read(name)
        return self.changed[name](df) if name in self.changed else df


def test_a_repeated_curve_row_moves_nothing(spark):
    today = spark.createDataFrame([(D, TS, "CAD", r, 5.0, v) for r, v in (("GOVT", 3.0), ("AA", 4.0))], CURVE)
    base = spark.createDataFrame([(Q, TS, "CAD", r, 5.0, v) for r, v in (("GOVT", 2.5), ("AA", 3.0))], CURVE)
    weights = spark.createDataFrame([("P", "CAD", 5.0, "AA", 0.5)], "lowest_level_portfolio_name string, "
                                    "currency_code string, tenor double, rating string, weight double")
    once = curves.snapshot_diff(today, base)
    twice = curves.snapshot_diff(today.union(today), base.union(base))
    assert rows(twice) == rows(once) and once.count() == 2
    moved = curves.blend_spreads(twice, weights).first()
    assert moved.blended_corporate_spread_change == 50.0
    assert curves.blend_spreads(twice, weights, other_rate=7).first().total_rate_change_base == 57.0


def test_a_replayed_curve_batch_replaces_itself(spark):
    ws = sinks.workspace(spark, "test-replay")
    part = [(day, TS, "CAD", "AA", t, v) for day, v in ((Q, 1.0), (D, 2.0)) for t in (1.0, 5.0)]
    for batch in (part[:3], part[3:], part[3:], part):
        curve_stream.apply_curve_batch(spark, spark.createDataFrame(batch, CURVE), Q, f"{ws}/current", f"{ws}/moves")
    assert spark.read.parquet(f"{ws}/current").count() == 4
    assert sorted(r.rate_change for r in spark.read.parquet(f"{ws}/moves").collect()) == [100.0, 100.0]


def test_a_load_written_twice_counts_once(spark, data_dir):
    ws, when = sinks.workspace(spark, "test-load-twice"), dt.datetime(2026, 5, 11, 18)
    first, second = (forecast.daily_capital_forecast(spark, f"{data_dir}/sf0.001", stage_dir=ws, load_ts=when).count()
                     for _ in range(2))
    assert first == second > 0
    assert spark.read.parquet(f"{ws}/daily_capital").count() == first


def test_backfill_replaces_its_dates(spark, data_dir):
    path = sinks.workspace(spark, "test-backfill")
    first = forecast.daily_capital_backfill(spark, f"{data_dir}/sf0.001", output_dir=path).count()
    again = forecast.daily_capital_backfill(spark, f"{data_dir}/sf0.001", output_dir=path)
    assert again.count() == first == spark.read.parquet(path).count() > 0
    day = again.agg(F.max("forecast_date")).first()[0]
    one = forecast.daily_capital_forecast(spark, f"{data_dir}/sf0.001", forecast_date=day, write=False)
    assert abs(again.where(F.col("forecast_date") == day).agg(F.sum("ir_ec_down")).first()[0]
               - one.agg(F.sum("ir_ec_down")).first()[0]) < 1e-6


def test_grid_keeps_groups_with_null_keys(spark):
    labels = [("RF+50", 5.0), ("RF+100", 10.0), ("RF-50", -5.0), ("RF-100", -10.0), ("RF+200", 21.0), ("RF-200", -21.0)]
    table = spark.createDataFrame([(k, s, a) for k in ("x", None) for s, a in labels], "g string, scenario_name string, amount double")
    grid = {r.g: r for r in curves.sensitivity_grid(table, ["g"]).collect()}
    assert set(grid) == {"x", None}
    assert grid[None].v_p200 == grid["x"].v_p200 != 0


def test_pairs_of_a_dominant_currency(spark):
    scenarios = spark.createDataFrame([("USD", s) for s in range(1200)] + [("CAD", 1)], "currency string, scenario long")
    profile = spark.createDataFrame([(1, "USD"), (2, "USD"), (3, "CAD"), (4, "EUR")], "p int, ccy string")
    got = pair_with_scenarios(profile, "ccy", scenarios, bucket=100)
    assert {(r.p, r["count"]) for r in got.groupBy("p").count().collect()} == {(1, 1200), (2, 1200), (3, 1)}
    assert got.distinct().count() == got.count()


def test_every_finding_is_saved(spark):
    folder = sinks.workspace(spark, "test-findings")
    assert sinks.save_findings(spark.range(35), folder, "many") == 35
    assert spark.read.parquet(f"{folder}/many").count() == 35


def test_an_absent_feed_is_rejected(spark, data_dir):
    only = Replaced(spark, f"{data_dir}/sf0.001", dv01_exposures=lambda d: d.where("feed = 'liabilities'"))
    with pytest.raises(ValueError, match="fixed_income"):
        hedge.partial_dv01(spark, only)
    found = {tuple(r) for r in diagnostics.input_contract_check(spark, only).collect()}
    assert found == {("dv01_exposures:fixed_income", "empty_slice", ""), ("dv01_exposures:derivatives", "empty_slice", "")}
    assert diagnostics.input_contract_check(spark, f"{data_dir}/sf0.001").count() == 0


@pytest.mark.parametrize("table,column", [("fx_rates", "ingestion_ts"), ("ear_shocks", "effective_date"),
                                          ("ir_gamma", "currency_code"), ("dim_members", "calendar_date"),
                                          ("stress_sizes", "shocks_bps"), ("gam_sensitivities", "source_file")])
def test_every_missing_column_is_a_finding(spark, data_dir, table, column):
    lacking = Replaced(spark, f"{data_dir}/sf0.001", **{table: lambda d: d.drop(column)})
    found = {tuple(r) for r in diagnostics.input_contract_check(spark, lacking).collect()}
    parts = [":part 1", ":part 2"] if table == "gam_sensitivities" else [""]
    assert found == {(table + part, "missing_column", column) for part in parts}


def test_curves_of_both_dates_are_checked(spark, data_dir):
    t = f"{data_dir}/sf0.001"
    no_base = Replaced(spark, t, par_curves=lambda d: d.where(F.col("reporting_date") > F.lit(Q)))
    assert [tuple(r) for r in diagnostics.input_contract_check(spark, no_base).collect()] == [
        ("par_curves", "empty_slice", "")]
    no_calendar = Replaced(spark, t, dim_members=lambda d: d.where("dimension != 'date'"))
    assert [tuple(r) for r in diagnostics.input_contract_check(spark, no_calendar).collect()] == [
        ("dim_members", "empty_slice", "")]


def test_null_parallel_amounts_keep_their_group(spark):
    made = [(g, label, amount) for g, two_hundred in (("a", None), ("b", 8.0))
            for label, amount in [("RF +50bps", 2.0), ("RF +100bps", 4.0), ("RF +200bps", two_hundred)]]
    rows = spark.createDataFrame([*made, ("c", "RF +50bps", 1.0)], "g string, scenario_name string, amount double")
    grid = {r.g: r for r in curves.sensitivity_grid(rows, ["g"]).collect()}
    assert set(grid) == {"a", "b"} and grid["a"].v_p200 == 0.0 and grid["a"].v_p50 == 2.0


def test_a_fractional_constant_rate_is_cut(spark):
    weights = spark.createDataFrame([("P", "CAD", 5.0, "AA", 0.5)], "lowest_level_portfolio_name string, "
                                    "currency_code string, tenor double, rating string, weight double")
    moves = spark.createDataFrame([("CAD", "GOVT", 5.0, 1.0)], "currency_code string, curve_name string, tenor double, rate_change double")
    assert rows(curves.blend_spreads(moves, weights, other_rate=0.9)) == rows(curves.blend_spreads(moves, weights))


def test_a_restated_date_without_common_points_loses_its_moves(spark):
    ws = sinks.workspace(spark, "test-restated")
    first = [(day, TS, "CAD", "AA", 1.0, v) for day, v in ((Q, 1.0), (D, 2.0), (dt.date(2026, 4, 2), 3.0))]
    later = [(D, dt.datetime(2026, 4, 9), "CAD", "AA", 7.0, 5.0)]
    for batch in (first, later, later):
        curve_stream.apply_curve_batch(spark, spark.createDataFrame(batch, CURVE), Q, f"{ws}/current", f"{ws}/moves")
    left = spark.read.parquet(f"{ws}/moves").collect()
    assert [(str(r.reporting_date), r.rate_change) for r in left] == [("2026-04-02", 200.0)]


@pytest.mark.parametrize("block", [3, 10**6])
def test_pairs_over_blocks_of_positions(spark, block):
    scenarios = spark.createDataFrame([(c, s) for c in ("USD", "CAD") for s in range(30)], "currency string, scenario long")
    profile = spark.createDataFrame([(i, "CAD" if i % 9 == 0 else "USD") for i in range(50)] + [(99, "EUR")], "p int, ccy string")
    got = pair_with_scenarios(profile, "ccy", scenarios, bucket=10, block=block)
    assert got.count() == got.distinct().count() == 50 * 30
    assert got.where("ccy != currency").isEmpty() and set(got.columns) == {"p", "ccy", "currency", "scenario"}


def test_pairs_are_dealt_over_tasks_by_their_number(spark):
    scenarios = spark.range(100).select(F.lit("USD").alias("currency"), F.col("id").alias("scenario"))
    profile = spark.range(100).select(F.lit("USD").alias("ccy"), F.col("id").alias("p"))
    got = pair_with_scenarios(profile, "ccy", scenarios, bucket=10, block=10)
    tasks = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 10_000 and len(tasks) > 40 and max(tasks) < 1000


def test_losses_with_gamma_by_portfolio(spark):
    keys = "security_currency string, asset_holding string, lowest_level_portfolio_name string, legal_id int"
    partial = spark.createDataFrame([("CAD", "liability", "P one", 1, 1.0, 2.0), ("CAD", "liability", "P one", 1, 5.0, 3.0),
                                     ("EUR", "bond", None, 2, 1.0, 7.0)], f"{keys}, tenor double, partial_dv01 double")
    li = hedge.LossInputs(
        partial, spark.createDataFrame([("CAD", 1.0, 1, 0.5), ("CAD", 5.0, 1, 2.0), ("CAD", 5.0, 2, 1.0), ("CAD", 9.0, 3, 1.0),
                                        ("USD", 1.0, 1, 1.0)], "currency string, tenor double, scenario long, shock double"),
        spark.createDataFrame([("CAD", 1, 2.0)], "currency string, scenario long, avg_shock double"),
        spark.createDataFrame([("P one", "CAD", 10.0)], "gamma_name string, currency string, gamma double"),
        partial.limit(0), "portfolio")
    got = {(r.security_currency, r.scenario): (r.liab_linear, r.liab_gamma, r.liab_total, r.bond, r.total)
           for r in hedge.losses_from_pairs(hedge.loss_pairs(li)).collect()}
    assert got == {("CAD", 1): (700.0, 20.0, 720.0, 0.0, 720.0), ("CAD", 2): (300.0, 0.0, 0.0, 0.0, 0.0),
                   ("EUR", 1): (0.0, 0.0, 0.0, 700.0, 700.0)}


@pytest.mark.parametrize("pilot, margin", [(10_000, 6.0), (40, 6.0), (40, 0.0)])
def test_percentiles_of_products_are_exact(spark, pilot, margin):
    factors = {("a", i): [float(i * 37 % 101), float(i % 7)] for i in range(900)} | {("b", 1): [2.0, 1.0]}
    weights = {(None, "a"): [1.0, -2.0], ("x", "a"): [0.0, 0.0], ("y", "a"): [-1.0, 0.5], ("x", "b"): [3.0, 1.0],
               ("x", "none"): [1.0, 1.0]}
    got = percentile_of_products(
        spark.createDataFrame([(*k, w) for k, w in weights.items()], "name string, key string, weights array<double>"),
        spark.createDataFrame([(*k, f) for k, f in factors.items()], "key string, scenario long, factors array<double>"),
        "key", "0.95", pilot=pilot, margin=margin).collect()
    want = {}
    for (name, key), w in weights.items():
        losses = sorted(w[0] * f[0] + w[1] * f[1] for (of, _), f in factors.items() if of == key)
        if losses:
            want[name, key] = (len(losses), losses[-(-95 * len(losses) // 100) - 1])
    assert {(r.name, r.key): (r.n, r.value) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("odd", [3.0, float("nan")])
def test_pairs_are_plain_products_and_missing_shocks_add_nothing(spark, capsys, odd):
    keys = "security_currency string, asset_holding string, lowest_level_portfolio_name string, legal_id int"
    partial = spark.createDataFrame([("USD", "bond", "P", 1, 1.0, 2.0), ("USD", "bond", "P", 1, 5.0, odd),
                                     ("USD", "bank", "P", 2, 5.0, 4.0)], f"{keys}, tenor double, partial_dv01 double")
    li = hedge.LossInputs(
        partial, spark.createDataFrame([("USD", 1.0, 1, 0.5), ("USD", 5.0, 1, None), ("USD", 1.0, 2, float("inf")), ("USD", 5.0, 2, 1.0)],
                                       "currency string, tenor double, scenario long, shock double"),
        spark.createDataFrame([], "currency string, scenario long, avg_shock double"),
        spark.createDataFrame([], "gamma_name string, currency string, gamma double"), partial.limit(0), "portfolio")
    losses = hedge.losses_from_pairs(hedge.loss_pairs(li))
    got = {(r.legal_id, r.scenario): str(r.total) for r in losses.collect()}
    assert got == {(1, 1): "100.0", (1, 2): "inf" if odd == 3 else "nan", (2, 2): "400.0"}
    losses.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "SortMergeJoin [_tile" in line]
    assert joins and all(line.endswith("Inner") for line in joins)  # no condition to check for each pair


def test_lookups_that_change_the_row_count_are_rejected(spark):
    with pytest.raises(ValueError, match="changed 3 rows to 4"):
        quality.require_same_count(spark.range(3), spark.range(4), "positions")


def test_gamma_is_looked_up_at_the_level_used(spark):
    partial = spark.createDataFrame([("liability", "CAD", "P one", 1)], "asset_holding string, security_currency string, "
                                    "lowest_level_portfolio_name string, legal_id int")
    hierarchy = spark.createDataFrame([], "portfolio_key string, tam_segment_name string")
    gamma = spark.createDataFrame([("P one", "CAD", 1.0)], "gamma_name string, currency string, gamma double")
    assert quality.unmatched_gamma(partial, hierarchy, gamma, "portfolio").count() == 0
    assert quality.unmatched_gamma(partial, hierarchy, gamma).count() == 1
    missing = gamma.withColumn("gamma", F.lit(None).cast("double"))
    assert quality.unmatched_gamma(partial, hierarchy, missing, "portfolio").count() == 1


def test_a_segment_override_changes_the_segment(spark):
    hierarchy = spark.createDataFrame([("P", "CAD", "CAD Term")], "lowest_level_portfolio_name string, "
                                      "target_currency_name string, liability_segment_name string")
    assert forecast.portfolio_segments(hierarchy, {"P": "X"}).first().segment == "X"
    assert forecast.portfolio_segments(hierarchy, {}).first().segment == "CAD Term"


def test_restated_rates(spark, data_dir):
    old, new, day = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.date(2025, 12, 31)
    fx = [("usd ", day, 1.3, old), ("USD", day, 1.4, new), ("EUR", day, 1.5, old), ("EUR", day, 1.5, new),
          ("GBP", day, 1.7, new), ("JPY", day, 0.01, old), ("USD", Q, 1.3, new), ("USD", day, 9.0, dt.datetime(2025, 1, 1))]
    made = spark.createDataFrame(fx, "code string, date date, bs_rate double, ingestion_ts timestamp_ntz")
    got = diagnostics.fx_restatement_diff(spark, Replaced(spark, f"{data_dir}/sf0.001", fx_rates=lambda _: made))
    assert {(r.code, r.old_rate, r.new_rate) for r in got.collect()} == {
        ("USD", 1.3, 1.4), ("GBP", None, 1.7), ("JPY", 0.01, None)}


def test_contributions_add_up_to_the_percentile_loss(spark, data_dir):
    t = f"{data_dir}/sf0.001"
    total = {r.security_currency: r.total for r in hedge.percentile_scenario(spark, t).collect()}
    got = hedge.position_loss_contributions(spark, t).collect()
    assert {r.security_currency for r in got} == set(total)
    for ccy, want in total.items():
        own = [r for r in got if r.security_currency == ccy]
        assert abs(sum(r.loss for r in own) - want) <= 0.01 * len(own)
        assert all(r.loss_rank == 1 + sum(x.loss > r.loss for x in own) for r in own)
