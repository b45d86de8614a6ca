"""Reports that compare runs, against plain Python over the detailed rows."""

import datetime as dt
from collections import defaultdict
from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.test_repeats_and_checks import Replaced
from tidemark.functions.dates import quarter_end_before
from tidemark.operators.percentiles import rank_from_top
from tidemark.plans import forecast, hedge
from tidemark.sources.tables import TablesAsOf


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def priced(spark, small):
    """The inputs of the losses and every pair of position group and scenario."""
    li = hedge.loss_inputs(spark, hedge.read_hedge_inputs(spark, small))
    return li, hedge.loss_pairs(li).checkpoint()


def percentile(values):
    return sorted(values)[ceil(95 * len(values) / 100) - 1]


def test_quarter_before():
    for day, want in (((2026, 3, 31), (2025, 12, 31)), ((2026, 5, 11), (2026, 3, 31)), ((2026, 1, 1), (2025, 12, 31))):
        assert quarter_end_before(dt.date(*day)) == dt.date(*want)


def test_ranks_with_ties_and_null_groups(spark):
    made = [(g, float(v % 37)) for g in ("a", None) for v in range(500)] + [("b", -1.0)]
    got = rank_from_top(spark.createDataFrame(made, "g string, v double"), ["g"], "v", "r", parts=7).collect()
    assert len(got) == len(made)
    assert all(r.r == 1 + sum(g == r.g and v > r.v for g, v in made) for r in got)


def test_incomplete_curves_match_the_pairs(priced):
    li, pairs = priced
    expected = li.partial.select("tenor").distinct().count()
    want = {(*(r[k] for k in hedge.LOSS_KEYS), r.scenario, r.tenors_used, expected) for r in pairs.collect()
            if r.asset_holding and r.tenors_used not in (0, expected)}
    got = [tuple(r) for r in hedge.incomplete_curves(li).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_portfolio_percentiles_and_gamma_match_the_pairs(spark, small, priced):
    totals, entities = defaultdict(lambda: defaultdict(float)), defaultdict(set)
    for r in hedge.losses_from_pairs(priced[1]).collect():
        totals[r.security_currency, r.lowest_level_portfolio_name][r.scenario] += (
            r.liab_linear + r.liab_gamma + r.bond + r.bank)
    for r in priced[1].where("asset_holding = 'liability' and gamma != 0").collect():
        entities[r.security_currency, r.lowest_level_portfolio_name].add(r.legal_id)
    got = {(r[0], r[1]): r for r in hedge.portfolio_loss_percentile(spark, small).collect()}
    assert set(got) == set(totals)
    for key, losses in totals.items():
        assert got[key].scenarios == len(losses)
        assert got[key].total == pytest.approx(percentile(losses.values()), abs=1e-4)
    assert {(r[0], r[1]): r.legal_entities for r in hedge.gamma_multiplicity(spark, small).collect()} == {
        key: len(ids) for key, ids in entities.items()}


def test_diversified_loss(spark, small):
    company = defaultdict(float)
    for r in hedge.reporting_losses(spark, small).collect():
        company[r.scenario] += r.total
    got = {r.measure: r for r in hedge.diversified_hedge_loss(spark, small).collect()}
    alone = sum(r.total for r in hedge.hedge_ineffectiveness(spark, small, report=False).collect())
    assert set(got) == set(hedge.MEASURES)
    assert got["total"].scenarios == len(company)
    assert got["total"].diversified_loss == pytest.approx(percentile(company.values()))
    assert got["total"].standalone_loss == pytest.approx(alone)


def test_causes_add_up(spark, small):
    now = {r.security_currency: r.total for r in hedge.hedge_ineffectiveness(spark, small, report=False).collect()}
    got = hedge.hedge_loss_change_by_cause(spark, small).collect()
    assert set(now) <= {r.security_currency for r in got}
    for r in got:
        assert r.total == pytest.approx(now.get(r.security_currency, 0.0))
        effects = r.exposure_effect + r.fx_effect + r.shock_effect + r.gamma_effect
        assert r.previous_total + effects == pytest.approx(r.total, abs=0.03)


def test_drivers_add_up_to_the_base_impact(spark, small):
    base = defaultdict(float)
    for r in forecast.interpolated_impacts(spark, small, write=False).collect():
        base[tuple(r[k] for k in forecast.KEY)] += r.interp_base
    got = {tuple(r[k] for k in forecast.KEY): r for r in forecast.value_change_by_driver(spark, small).collect()}
    assert set(got) == set(base)
    for key, r in got.items():
        assert r.value_change == pytest.approx(base[key])
        assert r.rate_effect + r.spread_effect == pytest.approx(r.value_change, abs=0.01)


def test_unchanged_assumptions_change_nothing(spark, small):
    same = forecast.capital_assumption_impact(spark, small, other_rate=0.9, segment_overrides=forecast.SEGMENT_OVERRIDES)
    assert {r.change for r in same.collect()} == {0.0}


def test_first_forecast_ignores_later_loads(spark, small):
    quarter, day = dt.date(2026, 3, 31), dt.date(2026, 4, 2)
    t = Replaced(spark, small, par_curves=lambda d: d.where(F.col("reporting_date").isin(quarter, day)))
    moment = t.par_curves.where(F.col("reporting_date") == day).agg(F.min("ingestion_ts")).first()[0]

    def capital(source):
        return {tuple(r[k] for k in forecast.KEY): r.ir_ec_down for r in forecast.daily_capital_forecast(
            spark, source, forecast_date=day, write=False).collect()}

    first, latest = capital(TablesAsOf(t, moment)), capital(t)
    got = {tuple(r[k] for k in forecast.KEY): r for r in forecast.capital_revision_history(spark, t).collect()}
    assert set(got) == set(first) | set(latest)
    for key, r in got.items():
        assert r.first_ir_ec_down == pytest.approx(first.get(key))
        assert r.ir_ec_down == pytest.approx(latest.get(key))
