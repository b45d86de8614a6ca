"""The report of overdue entities, against plain Python and over batches in any order."""

import datetime as dt
import random

from tidemark.sources import sinks
from tidemark.streaming import overdue

ROWS = "feed string, legal_id string, inception_date date, ingestion_ts timestamp_ntz"


def plain_report(rows):
    named = [(f, int(i), d, ts) for f, i, d, ts in rows if (i or "").strip().isdigit()]
    clock, out = max(r[3] for r in rows), set()
    for feed, entity in {r[:2] for r in named}:
        own = [r for r in named if r[:2] == (feed, entity)]
        for day in {r[2] for r in rows if r[0] == feed}:
            deadline = dt.datetime.combine(day, dt.time()) + dt.timedelta(7)
            times = [r[3] for r in own if r[2] == day]
            if day > min(r[2] for r in own) and deadline <= clock and not any(t <= deadline for t in times):
                out.add((feed, entity, day, deadline, min(times, default=None)))
    return out


def test_report_holds_in_any_order(spark):
    rng = random.Random(3)
    days = [dt.date(2025, 7, 1), dt.date(2025, 10, 1), dt.date(2026, 1, 1), dt.date(2026, 4, 1)]
    rows = [(f"f{rng.randrange(2)}", rng.choice(["1", " 2", "3 ", "4", "N/A", None]), day,
             dt.datetime.combine(day, dt.time()) + dt.timedelta(rng.choice([1, 6, 7, 8, 40]))) for day in days for _ in range(9)]
    rows += rows[:5] + [("f0", None, dt.date(2026, 7, 1), dt.datetime(2026, 7, 2))]
    want = plain_report(rows)
    assert any(r[4] for r in want) and any(r[4] is None for r in want)
    for seed in range(3):
        ws = sinks.workspace(spark, "test-overdue")
        random.Random(seed).shuffle(rows)
        parts = [rows[:15], rows[15:16], rows[16:], rows[:15]]  # the first batch is replayed at the end
        for part in parts if seed else [rows]:
            overdue.apply_exposure_batch(spark, spark.createDataFrame(part, ROWS), f"{ws}/a", f"{ws}/o")
        assert {tuple(r) for r in spark.read.parquet(f"{ws}/o").select(*overdue.COLUMNS).collect()} == want


def test_stream_restarts_where_it_stopped(spark, data_dir):
    t, ws = f"{data_dir}/sf0.001", sinks.workspace(spark, "test-overdue")
    first = sorted(map(str, overdue.overdue_exposures_stream(spark, t, ws).collect()))
    exposures = spark.read.parquet(f"{t}/dv01_exposures.parquet").select("feed", "legal_id", "inception_date", "ingestion_ts")
    want = plain_report([tuple(r) for r in exposures.distinct().collect()])
    assert len(first) == len(want) > 0
    assert sorted(map(str, overdue.overdue_exposures_stream(spark, t, ws).collect())) == first
