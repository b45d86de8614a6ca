"""Rate and loss-tail reports against plain Python over small made-up tables or the detailed rows."""

import datetime as dt
import itertools
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_repeats_and_checks import Replaced
from tidemark.operators.as_of import join_as_of
from tidemark.operators.similar_names import nearest_names
from tidemark.plans import diagnostics, forecast, hedge, loss_tail, rates
from tidemark.sources import sinks
from tidemark.sources.tables import Tables

DAY = dt.date(2026, 4, 1)
CURVES = "reporting_date date, currency_code string, curve_name string, tenor double, parcurvevalue double, ingestion_ts timestamp_ntz"


def at(day, hour=0):
    return dt.datetime(2026, 4, day, hour)


def replaced(spark, root, **made):
    """The test tables with some of them replaced by made-up ones."""
    return Replaced(spark, root, **{name: lambda _, df=df: df for name, df in made.items()})


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def losses(spark, small):
    """Losses per currency and scenario of the smallest tables: {currency: {scenario: row}}."""
    found = defaultdict(dict)
    for r in hedge.reporting_losses(spark, small).collect():
        found[r.security_currency][r.scenario] = r
    return found


def percentile(values, p=0.95):
    return sorted(values)[math.ceil(round(p * len(values), 9)) - 1]


# ---------------------------------------------------------------- point in time

def test_join_as_of(spark):
    left = spark.createDataFrame([(1, at(d), d) for d in (1, 2, 5, 5, 9)] + [(None, at(3), 3), (2, at(9), 9)],
                                 "k int, ingestion_ts timestamp_ntz, id int")
    right = spark.createDataFrame([(1, at(2), 20), (1, at(6), 60), (1, at(6), 61), (None, at(1), 10), (2, at(10), 1)],
                                  "k int, ingestion_ts timestamp_ntz, v int")
    got = sorted((r.k or 0, r.id, r.known and r.known.v) for r in join_as_of(left, right, ["k"], "known").collect())
    assert got == [(0, 3, 10), (1, 1, None), (1, 2, 20), (1, 5, 20), (1, 5, 20), (1, 9, 61), (2, 9, None)]


def test_exposure_value_as_known(spark, small):
    cells = Tables(spark, small).dv01_exposures.limit(0)
    rows = [("f", DAY, " usd", 10.0, 2.0, at(2)), ("f", DAY, "USD", 1.0, None, at(2)), ("f", DAY, "USD", 5.0, None, at(9)),
            ("f", DAY, "CAD", 3.0, None, at(2)), ("f", DAY, None, 4.0, None, at(9)), ("g", DAY, "USD", 7.0, None, at(1))]
    made = spark.createDataFrame(rows, "feed string, inception_date date, security_currency string, dv01_1m double, "
                                       "dv01_360m double, ingestion_ts timestamp_ntz")
    fx = spark.createDataFrame(
        [("USD", dt.date(2026, 3, 31), 1.5, at(2)), (" usd", dt.date(2026, 3, 31), 1.25, at(2)),
         ("USD", dt.date(2026, 3, 31), 2.0, at(5)), ("USD", dt.date(2026, 2, 28), 9.0, at(1))],
        "code string, date date, bs_rate double, ingestion_ts timestamp_ntz")
    source = replaced(spark, small, dv01_exposures=cells.unionByName(made, allowMissingColumns=True), fx_rates=fx)
    got = {(r.feed, r.security_currency, r.ingestion_ts): tuple(r)[4:]
           for r in rates.exposure_value_as_known(spark, source).collect()}
    assert got == {("f", "USD", at(2)): (13.0, 1.5, 2.0, 19.5, 26.0, 6.5),
                   ("f", "USD", at(9)): (5.0, 2.0, 2.0, 10.0, 10.0, 0.0),
                   ("f", "CAD", at(2)): (3.0, 1.0, 1.0, 3.0, 3.0, 0.0),
                   ("f", None, at(9)): (4.0, None, None, None, None, None),
                   ("g", "USD", at(1)): (7.0, None, 2.0, None, 14.0, None)}


# ---------------------------------------------------------------- similar names

def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_brute_force(spark):
    rng = random.Random(2)

    def slip(name):
        at_ = rng.randrange(len(name) + 1)
        return name[:at_] + rng.choice(["", "x", "aa"]) + name[at_ + rng.randrange(2):]

    offered = {"".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(60)}
    offered |= {f"UNIVERSAL LIFE {x}{y}" for x, y in itertools.product("ABCDE", repeat=2)}
    names = {slip(slip(x)) for x in offered} | {"", "Q"}
    want = set()
    for n in names:
        near = {o: distance(n, o) for o in offered}
        least = min(near.values())
        want |= {(n, o, d) for o, d in near.items() if d == least <= 2}
    table = "scope int, name string"
    got = nearest_names(spark.createDataFrame([(1, n) for n in [*names, "Q", None]], table),
                        spark.createDataFrame([(1, n) for n in offered] + [(2, "Q"), (1, None)], table)).collect()
    assert {(r.name, r.suggestion, r.distance) for r in got} == want and len(got) == len(want)


def test_name_suggestions(spark, small):
    def named(table, names, column="lowest_level_portfolio_name", **more):
        rows = Tables(spark, small).read(table).orderBy(F.desc("ingestion_ts")).limit(1)
        made = spark.createDataFrame([(n,) for n in names], "made string")
        return rows.crossJoin(made).withColumns({column: F.col("made"), **more}).drop("made")

    source = replaced(spark, small, **{
        "portfolio_map": named("portfolio_map", ["par-whole  life 12", "TERM LIFE 12", "TERM LIVES 7", None, " "]),
        "portfolio_hierarchy": named("portfolio_hierarchy", ["PAR WHOLE LIFE 12", "TERM LIFE 13", "TERM LIFE 7"]),
        "gam_sensitivities": named("gam_sensitivities", ["TERM LIFE 133", "TEM LIFE 13"], source_file=F.lit("part 1")),
        "dim_members": named("dim_members", ["Par Whole Live 12", "PAR WHOLE LIFES 12", "TERM LIFE 13", "TERM LIFE 7"],
                             "member_name", dimension=F.lit("lowest_level_portfolio"))})
    got = sorted(map(tuple, diagnostics.portfolio_name_suggestions(spark, source).collect()))
    assert got == [("gam_sensitivities", "TEM LIFE 13", "TERM LIFE 13", 1),
                   ("portfolio_hierarchy", "PAR WHOLE LIFE 12", "PAR WHOLE LIFES 12", 1),
                   ("portfolio_hierarchy", "PAR WHOLE LIFE 12", "PAR WHOLE LIVE 12", 1),
                   ("portfolio_map", "TERM LIVES 7", "TERM LIFE 7", 2)]


# ---------------------------------------------------------------- curves

def curve_tables(spark, small, rows):
    return replaced(spark, small, par_curves=spark.createDataFrame(rows, CURVES))


def test_zero_curves(spark, small):
    flat = [(DAY, "CAD", "GOVT", t, 4.0, at(2)) for t in (0.5, 10.0)]
    bent = [(DAY, "USD", "GOVT", 2.0, 3.0, at(2)), (DAY, "USD", "GOVT", 4.0, 5.0, at(2)), (DAY, "USD", "GOVT", 4.0, 4.0, at(2)),
            (DAY, "USD", "GOVT", 9.0, None, at(2)), (DAY, "USD", "GOVT", 3.0, 9.0, at(1)), (DAY, "X", "GOVT", 0.5, 1.0, at(2))]
    steep = [(DAY, "EUR", "GOVT", 1.0, 1.0, at(2)), (DAY, "EUR", "GOVT", 3.0, 99.0, at(2)), (DAY, "EUR", "GOVT", 4.0, 1.0, at(2))]
    rows = rates.zero_curves(spark, curve_tables(spark, small, flat + bent + steep)).collect()
    got = {(r.currency_code, r.year): r for r in rows}
    assert len(got) == len(rows) == 10 + 4 + 4
    for year in range(1, 11):
        r = got["CAD", year]
        assert (r.par_rate, r.zero_rate, r.forward_rate) == pytest.approx((4.0, 4.0, 4.0))
    factors = []
    for year, par in enumerate((3.0, 3.0, 4.0, 5.0), 1):
        factors.append((1 - par / 100 * sum(factors)) / (1 + par / 100))
        r, before = got["USD", year], factors[-2] if year > 1 else 1.0
        assert (r.par_rate, r.discount_factor) == pytest.approx((par, factors[-1]))
        assert r.zero_rate == pytest.approx(100 * (factors[-1] ** (-1 / year) - 1))
        assert r.forward_rate == pytest.approx(100 * (before / factors[-1] - 1))
    assert got["EUR", 2].discount_factor > 0 and got["EUR", 4].par_rate == 1.0
    assert all(x is None for year in (3, 4) for x in tuple(got["EUR", year])[5:])


def test_curve_factors(spark, small):
    rng = np.random.default_rng(1)
    start = dt.date(2026, 3, 31)
    values = rng.normal(size=(12, 8)).cumsum(axis=0) * np.arange(1, 9)
    rows = [(start + dt.timedelta(d), "CAD", "GOVT", float(t), float(v), at(2)) for d in range(12)
            for t, v in zip(rates.FACTOR_TENORS, values[d])]
    rows = [r for r in rows if r[0] != start + dt.timedelta(4) or r[3] != 7.0]  # this date doesn't count
    rows += [(start + dt.timedelta(d), "USD", "GOVT", float(t), 1.0, at(2)) for d in range(9) for t in rates.FACTOR_TENORS]
    got = rates.curve_factors(spark, curve_tables(spark, small, rows)).collect()
    changes = np.diff(np.delete(values, 4, axis=0), axis=0)
    strength, vectors = np.linalg.eigh(np.cov(changes.T))
    assert len(got) == 24 and {r.currency_code for r in got} == {"CAD"}
    for r in got:
        v = vectors[:, -r.factor]
        assert r.loading == pytest.approx((v * np.sign(v[-1]))[rates.FACTOR_TENORS.index(int(r.tenor))], abs=1e-9)
        assert r.explained == pytest.approx(strength[-r.factor] / strength.sum())


def test_suspicious_points(spark, small):
    rng = random.Random(8)
    series = [(rng.gauss(0, 0.01) if d not in (5, 30, 44) else 1.0) for d in range(50)]
    days = [dt.date(2026, 1, 1) + dt.timedelta(2 * d) for d in range(50)]
    value, rows = 3.0, []
    for day, move in zip(days, series):
        value += move
        rows.append((day, "CAD", "A", 5.0, value, at(2)))
    got = rates.suspicious_curve_points(spark, curve_tables(spark, small, rows)).collect()
    want = {}
    for i in range(11, 50):
        recent = series[max(1, i - 20):i]
        usual = statistics.median(recent)
        spread = statistics.median(abs(m - usual) for m in recent)
        if abs(series[i] - usual) > 8 * spread:
            want[days[i]] = (series[i], usual, spread)
    assert {days[30], days[44]} <= set(want) and {r.reporting_date for r in got} == set(want)
    for r in got:
        assert (r.move, r.usual_move, r.usual_spread) == pytest.approx(want[r.reporting_date], abs=1e-9)


# ---------------------------------------------------------------- loss tail

def test_binomial_quantiles():
    for n, level in itertools.product((1, 5, 50, 1000), (0.025, 0.5, 0.975)):
        below = list(itertools.accumulate(math.comb(n, k) * 0.95**k * 0.05**(n - k) if n < 1000 else
                                          math.exp(math.log(math.comb(n, k)) + k * math.log(0.95) + (n - k) * math.log(0.05))
                                          for k in range(n + 1)))
        assert loss_tail.binomial_quantile(n, 0.95, level) == next(k for k, s in enumerate(below) if s >= level)


def test_loss_confidence(spark, small, losses):
    got = loss_tail.hedge_loss_confidence(spark, small).collect()
    assert len(got) == 6 * len(losses)
    for r in got:
        values = sorted(x[r.measure] for x in losses[r.security_currency].values())
        n = len(values)
        low, high = (loss_tail.binomial_quantile(n, 0.95, x) for x in (0.025, 0.975))
        want = (percentile(values), values[max(1, low) - 1], values[min(n, high + 1) - 1])
        assert (r.loss, r.loss_low, r.loss_high) == pytest.approx(want)
        assert r.loss_low <= r.loss <= r.loss_high


def test_hedge_trades(spark, small, losses):
    li = hedge.loss_inputs(spark, hedge.read_hedge_inputs(spark, small))
    shocks = {(r.currency, r.scenario, r.tenor): r.shock or 0.0 for r in li.shocks.collect()}
    known = {c for c, _, _ in shocks}
    rows = loss_tail.hedge_trades(spark, small).collect()
    assert len(rows) == 4 * len(losses)
    trades = defaultdict(dict)
    for r in rows:
        trades[r.security_currency][r.tenor] = r
    for currency, found in trades.items():
        of = currency if currency in known else "USD"
        keys = sorted(losses[currency])
        s = np.array([[100 * shocks.get((of, k, t), 0.0) for t in (2.0, 5.0, 10.0, 30.0)] for k in keys])
        total = np.array([losses[currency][k].total for k in keys])
        x = np.array([found[t].trade_dv01 for t in (2.0, 5.0, 10.0, 30.0)])
        best = np.linalg.lstsq(s, -total, rcond=1e-7)[0]
        left, least = ((total + s @ y)**2 for y in (x, best))
        assert left.sum() <= least.sum() * (1 + 1e-6) + 1e-6 and (x**2).sum() <= (best**2).sum() * (1 + 1e-4) + 1e-6
        assert found[2.0].loss_before == pytest.approx(percentile(total))
        assert found[2.0].loss_after == pytest.approx(percentile(total + s @ x), abs=1e-4)


def test_loss_to_date(spark, small, losses):
    exposure = defaultdict(lambda: defaultdict(float))
    for r in hedge.partial_dv01(spark, small).where("asset_holding is not null").collect():
        exposure[r.security_currency][r.tenor] += r.partial_dv01
    lines = defaultdict(dict)
    for r in diagnostics.curve_moves_history(spark, small).where("curve_name = 'GOVT' and rate_change is not null").collect():
        lines[r.reporting_date, r.currency_code][r.tenor] = r.rate_change
    want = {}
    for (day, currency), line in lines.items():
        if currency in exposure:
            x = sorted(line)
            loss = sum(a * np.interp(t, x, [line[i] for i in x]) for t, a in exposure[currency].items())
            want[day, currency] = loss, percentile([r.liab_linear + r.bond + r.bank for r in losses[currency].values()])
    got = loss_tail.hedge_loss_to_date(spark, small).collect()
    assert len(got) == len(want) > 0
    for r in got:
        loss, limit = want[r.reporting_date, r.security_currency]
        assert (r.loss, r.loss_limit) == pytest.approx((loss, limit), rel=1e-9, abs=1e-4)
        assert r.breached == (r.loss > r.loss_limit)
        assert r.used == (pytest.approx(r.loss / r.loss_limit) if r.loss_limit > 0 else None)


def test_recombination_keeps_sums():
    rng = np.random.default_rng(0)
    points = np.column_stack([np.ones(5000), rng.integers(0, 2, (5000, 40))]).astype(float)
    weights = rng.integers(1, 5, 5000).astype(float)
    kept, new = loss_tail.recombined(points, weights)
    assert len(kept) <= 41 and (new > 0).all() and len(set(kept)) == len(kept)
    assert new @ points[kept] == pytest.approx(weights @ points, rel=1e-9)


@pytest.mark.parametrize("currencies,n", [(12, 3000), (2, 150)])
def test_representative_scenarios_keep_the_tails(spark, currencies, n):
    rng = np.random.default_rng(4)
    units = [None, *(f"C{i}" for i in range(currencies - 1))]
    totals = rng.standard_t(3, (n, currencies)).round(1) * 1e6
    totals[:, 1] = 0.0
    rows = [(u, s, float(totals[s, i])) for s in range(n) for i, u in enumerate(units) if (s + i) % 97]
    for s, i in itertools.product(range(n), range(currencies)):
        if not (s + i) % 97:
            totals[s, i] = 0.0
    got = loss_tail.scenario_set(spark.createDataFrame(rows, "security_currency string, scenario long, total double"))
    weights = {r.scenario: r.weight for r in got.collect()}
    assert len(weights) <= 200 and min(weights.values()) > 0 and sum(weights.values()) == pytest.approx(n)
    if n <= 200:
        assert set(weights.values()) == {1.0} and len(weights) == n
    for values in [*totals.T, totals.sum(axis=1)]:
        ordered = sorted(values)
        for p in (0.90, 0.95, 0.99):
            total = 0.0
            for v, w in sorted((values[s], w) for s, w in weights.items()):
                total += w
                if total >= p * n - 1e-6:
                    break
            slack = 0.01 if n > 200 else 0.0
            assert (ordered[math.ceil((p - slack) * n - 1e-9) - 1] <= v
                    <= ordered[min(n, math.ceil((p + slack) * n - 1e-9)) - 1])


def test_pooled_percentiles(spark, small):
    store = sinks.workspace(spark, "test-pooled")
    got = loss_tail.pooled_loss_percentiles(spark, small, store).collect()
    quarters = [r[0] for r in Tables(spark, small).ear_shocks.select("effective_date").distinct().collect()]
    every = defaultdict(list)
    for q in quarters:
        priced = hedge.loss_inputs(spark, hedge.read_hedge_inputs(spark, small, quarter_end=q))
        for r in hedge.summed_losses(priced).collect():
            every[r.security_currency].append(r.total)
    assert len(got) == 3 * len(every) and len(quarters) > 1
    for r in got:
        values = sorted(every[r.security_currency])
        at_ = r.level * len(values)
        assert r.losses == len(values)
        assert values[max(0, int(at_) - 2)] - 1e-6 <= r.loss <= values[min(len(values) - 1, int(at_) + 1)] + 1e-6
    assert loss_tail.save_loss_distributions(spark, small, store) == 0
    newer = Replaced(spark, small, fx_rates=lambda d: d.withColumn("ingestion_ts", F.when(
        F.col("date") == F.lit(max(quarters)), F.col("ingestion_ts") + F.expr("interval 1 day")).otherwise(F.col("ingestion_ts"))))
    assert loss_tail.save_loss_distributions(spark, newer, store) == 1


# ---------------------------------------------------------------- capital

def test_capital_report(spark, small):
    fx = {r.code: r.fx_rate for r in hedge.fx_snapshot(spark, small).collect()}
    want = defaultdict(lambda: [0.0, 0])
    for r in forecast.daily_capital_forecast(spark, small, write=False).collect():
        rate = fx.get((r.currency_code or "").strip().upper())
        names = (r.country_name, r.product_type_name, r.lowest_level_portfolio_name)
        for split in itertools.product((True, False), repeat=3):
            cell = want[(*split, *(n if s else None for n, s in zip(names, split)))]
            cell[0] += r.ir_ec_down * (rate or 0.0)
            cell[1] += rate is None
    got = {tuple(r)[:6]: tuple(r)[6:] for r in forecast.capital_report(spark, small).collect()}
    assert set(got) == set(want) and len(got) > 8
    for key, (capital, unconverted) in want.items():
        assert got[key][0] == pytest.approx(capital, abs=1e-6) and got[key][1] == unconverted
