"""Hand-worked cases for the operators (values invented for the tests)."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions import spline as S
from tidemark.operators import curves as C
from tidemark.operators.percentiles import kth_smallest, nearest_rank
from tidemark.operators.reshape import unpivot_tenors
from tidemark.plans import hedge
from tidemark.sources.snapshots import latest_period, newest_load, newest_load_per
from tidemark.functions.text import int_text, normalize_name
from tidemark.functions.dates import parse_iso_date

GROUP = ["g"]


def test_spline_fixture_values():
    y = np.array([520, 230, 110, 0, -100, -190, -340.0])
    expect = {"natural": [670.991848, 369.008152, 53.909647, -51.253397, -146.396060,
                          -268.383152, -411.616848],
              "not-a-knot": [701.882353, 364.686275, 53.807598, -51.265931, -146.243873,
                             -270.019608, -399.882353]}
    xs = [-250, -150, -25, 25, 75, 150, 250]
    for boundary, want in expect.items():
        k = S.moment_matrix(S.GRID_KNOTS, boundary)
        m = k @ y
        kn = np.array(S.GRID_KNOTS)
        got = []
        for x in xs:
            i = 0 if x < kn[1] else (5 if x >= kn[5] else int(np.searchsorted(kn, x, "right") - 1))
            h = kn[i + 1] - kn[i]
            a, b = kn[i + 1] - x, x - kn[i]
            got.append((m[i] * a ** 3 + m[i + 1] * b ** 3) / (6 * h)
                       + (y[i] / h - m[i] * h / 6) * a + (y[i + 1] / h - m[i + 1] * h / 6) * b)
        assert np.allclose(got, want, atol=1e-6)


def test_spline_columns_pass_through_knots_and_lines(spark):
    rows = [(520.0, 230.0, 110.0, 0.0, -100.0, -190.0, -340.0),
            (-400.0, -200.0, -100.0, 0.0, 100.0, 200.0, 400.0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in C.GRID_COLUMNS))
    at = {f"x{i}": F.lit(k) for i, k in enumerate(S.GRID_KNOTS)}
    at["line"] = F.lit(-250.0)
    out = C.spline_revalue(df, at).collect()
    for r, src in zip(out, rows):
        for i in range(7):
            assert r[f"x{i}"] == pytest.approx(src[i], abs=1e-9)
    assert out[1]["line"] == pytest.approx(-500.0, abs=1e-9)
    assert out[0]["line"] == pytest.approx(670.991848, abs=1e-6)


def test_nearest_rank_exact(spark):
    df = spark.createDataFrame([(n,) for n in (1, 19, 20, 21, 100, 5000)], "n long")
    got = [r[0] for r in df.select(nearest_rank("0.95", F.col("n"))).collect()]
    assert got == [1, 19, 19, 20, 95, 4750]
    assert df.select(nearest_rank("0.55", F.lit(100))).first()[0] == 55


def test_kth_smallest_matches_sorting(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(5):
        n = rnd.choice([1, 3, 50, 400])
        for _ in range(n):
            v = rnd.choice([None, 0.0, float(rnd.randint(-50, 50)), rnd.random()])
            rows.append((g, v, n))
    df = spark.createDataFrame(rows, "g int, v double, n long").withColumn(
        "k", nearest_rank("0.95", F.col("n")))
    got = {r["g"]: r["v"] for r in kth_smallest(df, GROUP, "v", "k").collect()}
    for g in range(5):
        vals = sorted(v for gg, v, _ in rows if gg == g and v is not None)
        n = sum(1 for gg, _, _ in rows if gg == g)
        k = -(-95 * n // 100)
        if k <= len(vals):
            assert got[g] == vals[k - 1]
        else:
            assert g not in got


def test_newest_load_semantics(spark):
    t1, t2, t3 = (dt.datetime(2026, 4, d) for d in (1, 2, 3))
    q1, q2 = dt.date(2026, 3, 31), dt.date(2026, 6, 30)
    df = spark.createDataFrame([(q1, t1, "a"), (q1, t2, "b"), (q1, t2, "c"), (q2, t3, "d")],
                               "d date, ingestion_ts timestamp, v string")
    assert sorted(r.v for r in newest_load(df, F.col("d") == F.lit(q1)).collect()) == ["b", "c"]
    assert [r.v for r in newest_load(df).collect()] == ["d"]
    assert newest_load(df, F.col("d") == F.lit(dt.date(2026, 9, 30))).count() == 0
    assert sorted(r.v for r in newest_load_per(df, ["d"]).collect()) == ["b", "c", "d"]
    assert [r.v for r in latest_period(df, "d").collect()] == ["d"]
    with pytest.raises(ValueError):
        parse_iso_date("2026/03/31")


def test_cleaning(spark):
    df = spark.createDataFrame([("  7 ",), ("N/A",), ("12.5",), (None,)], "x string")
    assert [r[0] for r in df.select(int_text("x")).collect()] == [7, None, None, None]
    df = spark.createDataFrame([("Seg-One",), ("SEG  one",), (" seg - one ",)], "x string")
    assert {r[0] for r in df.select(normalize_name("x")).collect()} == {"SEG ONE"}


def test_unpivot_keeps_nulls_and_rejects_no_tenors(spark):
    df = spark.createDataFrame([(1, 2.0, None)], "id int, dv01_12m double, dv01_120m double")
    out = unpivot_tenors(df, ["id"]).collect()
    assert [(r.tenor, r.dv01) for r in out] == [(1.0, 2.0), (10.0, None)]
    with pytest.raises(ValueError):
        unpivot_tenors(spark.createDataFrame([(1,)], "id int"), ["id"])


def _grid_input(spark):
    rows = []
    amounts = {-100: (22, 66, 110), -50: (10, 30, 50), 50: (-9, -27, -45), 100: (-16, -48, -80)}
    for s, (a2, a10, par) in amounts.items():
        sign = "+" if s > 0 else ""
        rows.append((f"Partial RF{sign}{s}, all tenors up to 2yr", float(a2)))
        rows.append((f"Partial RF{sign}{s}, all tenors up to 10yr", float(a10)))
        rows.append((f"RF {sign}{s}bps", float(par)))
    rows.append(("RF -200bps", 250.0))
    rows.append(("RF +200bps", -140.0))
    return spark.createDataFrame([("k",) + r for r in rows], "g string, scenario_name string, amount double")


def test_sensitivity_grid_fixture(spark):
    mi = _grid_input(spark)
    grid = {r.tenor: r for r in C.sensitivity_grid(mi, GROUP).collect()}
    assert grid[2].v_m200 == pytest.approx(119.791667, abs=1e-6)
    assert grid[10].v_m200 == pytest.approx(239.583333, abs=1e-6)
    assert grid[30].v_p200 == pytest.approx(-75, abs=1e-9)
    assert (grid[10].v_m100, grid[10].v_p50) == (44, -18)
    rec = {r.tenor: r for r in C.sensitivity_grid(mi, GROUP, "lag", "reconciled").collect()}
    assert [rec[t].v_m200 for t in (2, 10, 30)] == pytest.approx([50, 100, 100])
    assert [rec[t].v_p200 for t in (2, 10, 30)] == pytest.approx([-28, -56, -56])
    assert sum(rec[t].v_m200 for t in rec) == pytest.approx(250)


def test_blend_fixture(spark):
    moves = spark.createDataFrame(
        [("CAD", "GOVT", 1.0, 10.0), ("CAD", "A", 1.0, 20.0), ("CAD", "BBB", 1.0, 10.0),
         ("CAD", "BB", 1.0, 40.0)], "currency_code string, curve_name string, tenor double, rate_change double")
    weights = spark.createDataFrame(
        [("P", "CAD", 1.0, r, w) for r, w in
         (("GOVT", 0.5), ("AAA", 0.0), ("AA", 0.0), ("A", 0.25), ("BBB", 0.0), ("BB", 0.25))],
        "lowest_level_portfolio_name string, currency_code string, tenor double, rating string, weight double")
    r = C.blend_spreads(moves, weights).first()
    assert (r.rf_rate_change, r.blended_corporate_spread_change, r.total_rate_change_base) == (10, 15, 25)
    assert (r.total_rate_change_up50, r.total_rate_change_down50) == (75, -25)


def test_percentile_scenario_among_equal_totals(spark):
    rows = [("EQUAL", s, 5.0) for s in range(1, 21)] + [("ONE", 3, 1.0)]
    rows += [("FALLING", s, -float(s // 10)) for s in range(1, 41)]
    rep = spark.createDataFrame(rows, "security_currency string, scenario int, total double").repartition(3)
    # Of 40 falling totals the 38th is the 7th of the nine that are 0.
    assert {tuple(r) for r in hedge.percentile_scenario_of(rep).collect()} == {
        ("EQUAL", 19, 5.0), ("ONE", 3, 1.0), ("FALLING", 7, 0.0)}
