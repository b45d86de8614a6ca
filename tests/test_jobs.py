"""Job-level properties on the smallest tables."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import diagnostics, forecast, hedge
from tidemark.streaming import curves as curve_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _approx(rows):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]


def test_restart_equals_uninterrupted_run(spark, data_dir):
    t = f"{data_dir}/sf0.001"
    plain = _approx(_rows(forecast.daily_capital_forecast(spark, t, write=False)))
    restarted = _approx(_rows(forecast.daily_capital_forecast_restart(spark, t)))
    assert restarted == plain


def test_curve_stream_equals_history(spark, data_dir):
    t = f"{data_dir}/sf0.001"
    streamed = _approx(_rows(curve_stream.curve_moves_stream(spark, t)))
    assert streamed == _approx(_rows(diagnostics.curve_moves_history(spark, t)))


def test_history_rows_equal_single_date_runs(spark, data_dir):
    t = f"{data_dir}/sf0.001"
    hist = diagnostics.curve_moves_history(spark, t)
    day = dt.date(2026, 5, 15)
    one = forecast.curve_moves(spark, t, forecast_date=day)
    assert _rows(hist.where(F.col("reporting_date") == F.lit(day)).drop("reporting_date")) == _rows(one)


def test_percentile_levels_monotone_and_match_report(spark, data_dir):
    t = f"{data_dir}/sf0.001"
    lv = diagnostics.H.loss_percentile_levels(spark, t).collect()
    rep = {r.security_currency: r for r in hedge.hedge_ineffectiveness(spark, t, report=False).collect()}
    by = {}
    for r in lv:
        by.setdefault(r.security_currency, []).append(r)
    for ccy, rows in by.items():
        rows.sort(key=lambda r: r.level)
        for m in ("liab_total", "bond", "bank", "total"):
            vals = [getattr(r, m) for r in rows]
            assert vals == sorted(vals)
        at95 = [r for r in rows if abs(r.level - 0.95) < 1e-9][0]
        assert at95.total == rep[ccy].total


def test_normalized_keys_keep_every_exact_key(spark, data_dir):
    t = f"{data_dir}/sf0.001"
    k = list(forecast.KEY)
    exact = {tuple(r) for r in forecast.daily_capital_forecast(spark, t, write=False).select(*k).collect()}
    norm = {tuple(r) for r in forecast.daily_capital_forecast_normalized_keys(spark, t).select(*k).collect()}
    assert exact <= norm
