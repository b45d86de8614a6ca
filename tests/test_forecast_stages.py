"""The stages of the capital forecast on small hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.plans import forecast
from tidemark.plans.context import RunContext

PORTFOLIO = ("lowest_level_portfolio_name string, target_currency_name string, "
             "liability_segment_name string, product_type_name string")
WEIGHTS = ("liability_segment_name string, currency_code string, tenor double, curve_name string, "
           "refportvalue double")
MOVES = "currency_code string, curve_name string, tenor double, rate_change double"
KEY = ", ".join(f"{c} string" for c in forecast.KEY)


def inputs(spark, **tables):
    """Forecast inputs of which only some tables are read."""
    context = RunContext(**{f: None for f in RunContext.__dataclass_fields__}
                         | {"run_date": dt.date(2026, 5, 11), "quarter_end": dt.date(2026, 3, 31)})
    names = ("curves_today", "curves_base", "weights", "hierarchy", "sensitivities", "stress")
    return forecast.ForecastInputs(context, dt.date(2026, 5, 8), **{n: tables.get(n) for n in names})


def test_moves_are_blended_by_each_portfolios_weights(spark):
    hierarchy = spark.createDataFrame([
        ("OWN", "CAD", "Life", "x"), ("OWN", "CAD", "Life", "y"),  # one portfolio, two products
        ("DEFAULT", "CAD", "NaN", "x"), ("FALLS BACK", "CAD", "Unknown", "x"),
        ("ISLAND SURPLUS", "USD", "Life", "x"), ("NO WEIGHTS", "GBP", "Life", "x"),
        ("NO CURRENCY", None, "Life", "x")], PORTFOLIO)
    weights = spark.createDataFrame([
        ("Life", "CAD", 5.0, " aa ", 0.25), ("Life", "CAD", 5.0, "BIG", 0.5), ("Life", "CAD", 5.0, "BB", 0.1),
        ("Life", "CAD", 5.0, "CCC", 9.0), ("Life", "CAD", 10.0, "A", 1.0),
        ("CAD Risk Free", "CAD", 5.0, "GOVT", 1.0), ("USD Risk Free", "USD", 5.0, "GOVT", 1.0)], WEIGHTS)
    moves = spark.createDataFrame([
        ("CAD", "GOVT", 5.0, 10.0), ("CAD", "AA", 5.0, 8.0), ("CAD", "BB", 5.0, -20.0), ("USD", "GOVT", 5.0, -3.0)],
        MOVES)
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in
           forecast.blended_moves_of(inputs(spark, hierarchy=hierarchy, weights=weights), moves).collect()}
    # 8 x 0.25 - 20 x 0.6 = -10; at ten years nothing moved.
    assert got == {
        ("OWN", "CAD", 5.0): (0.0, 10.0, -10.0, 10.0, 0.0, 50.0, -50.0),
        ("OWN", "CAD", 10.0): (0.0, 0.0, 0.0, 0.0, 0.0, 50.0, -50.0),
        ("DEFAULT", "CAD", 5.0): (0.0, 10.0, 0.0, 10.0, 10.0, 60.0, -40.0),
        ("FALLS BACK", "CAD", 5.0): (0.0, 10.0, 0.0, 10.0, 10.0, 60.0, -40.0),
        ("ISLAND SURPLUS", "USD", 5.0): (0.0, -3.0, 0.0, -3.0, -3.0, 47.0, -53.0)}


def test_model_inputs_keep_known_scenarios_and_components(spark):
    hierarchy = spark.createDataFrame([("TERM-LIFE", "CAD", "Life", "t"), ("Term  Life", "USD", "Life", "t")], PORTFOLIO)
    tax, net = "Pre-Tax, Pre-MI", "Net Impact"
    kept = [(net, "P&L", "Gross BE"), (net, "OCI", "Gross RA"), (net, "Impacts absorbed by CSM", "Gross Excess CoG"),
            ("Liabilities Detail", "RA", "Modco BE")]
    rows = [("Canada", "term life", tax, sheet, earnings, "RF +50bps", 1.0) for sheet, earnings, _ in kept]
    rows += [rows[0],  # repeated: collapses
             ("Canada", "term life", tax, net, "RA", "RF +50bps", 1.0),
             ("Canada", "term life", "Post-Tax", net, "P&L", "RF +50bps", 1.0),
             ("Canada", "term life", tax, net, "P&L", "RF +75bps", 1.0),
             ("Canada", "other", tax, net, "P&L", "RF +50bps", 1.0)]
    feed = spark.createDataFrame(rows, "country_name string, lowest_level_portfolio_name string, tax_indicator_name "
                                 "string, balance_sheet_component_name string, ifrs_earnings_component_name string, "
                                 "scenario_name string, amount double")
    got = forecast.model_inputs_of(inputs(spark, hierarchy=hierarchy, sensitivities=feed)).collect()
    assert sorted((r.currency_code, r.ifrs_earnings_component_name, r.model_input) for r in got) == sorted(
        (currency, earnings, name) for currency in ("CAD", "USD") for _, earnings, name in kept)
    assert {(r.lowest_level_portfolio_name, r.forecast_type) for r in got} == {("term life", "Net")}


def test_sensitivities_and_capital_follow_from_the_impacts(spark):
    p, q, s = (("Canada", name, "t", "Net", "OCI", currency, None)
               for name, currency in (("P", "CAD"), ("Q", "CAD"), ("S", "XXX")))
    impacts = spark.createDataFrame(
        [(*p, 1.0, 11.0, -4.0), (*p, 2.0, 2.0, 2.5), (*q, 5.0, 5.0, None), (*s, 0.0, 1.0, -1.0)],
        f"{KEY}, interp_base double, interp_up50 double, interp_down50 double")
    sensitivities = forecast.forecast_sensitivities_of(impacts)
    got = {(r.lowest_level_portfolio_name, r.scenario): r.amount for r in sensitivities.collect()}
    assert got == {("P", "RF +50bps"): Decimal(10), ("P", "RF -50bps"): Decimal("-4.5"), ("Q", "RF +50bps"): 0,
                   ("Q", "RF -50bps"): 0, ("S", "RF +50bps"): 1, ("S", "RF -50bps"): -1}

    stress = spark.createDataFrame(
        [("CAD", False, "FC", -90.0), ("CAD", False, "FC", -110.0), ("CAD", True, "FC", 7.0), ("CAD", False, "X", 7.0)],
        "currency string, is_urr boolean, scenario string, shocks_bps double")
    capital = forecast.daily_capital_of(inputs(spark, stress=stress), sensitivities).collect()
    # 4.5 lost at 50 bp is 9 at the average stress of 100 bp; a currency without stress needs none.
    assert {r.lowest_level_portfolio_name: r.ir_ec_down for r in capital} == {"P": 9.0, "Q": 0.0, "S": 0.0}
    assert {(r.forecast_date, r.reporting_date) for r in capital} == {(dt.date(2026, 5, 8), dt.date(2026, 3, 31))}


def test_an_amount_too_large_for_its_type_is_an_error(spark):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        spark.range(1).select(forecast.quantize(F.lit(1e14))).collect()
