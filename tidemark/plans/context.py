"""Run-date context: the calendar row of the run date, its previous quarter end and the
latest forecast day on or before it.  Every job starts from it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import date_key, first_of_next_month_py, parse_iso_date
from tidemark.sources.snapshots import newest_load
from tidemark.sources.tables import Tables, tables

DEFAULT_RUN_DATE = dt.date(2026, 5, 11)


def date_members(dim_members: DataFrame) -> DataFrame:
    """Current version (newest load) of the date dimension."""
    return newest_load(dim_members, F.col("dimension") == "date")


def context_frame(dim_members: DataFrame, run_date: dt.date) -> DataFrame:
    """One row for ``run_date``: its member, the previous quarter end and the latest
    forecast day on or before it; no row if the run date has no member."""
    dates = date_members(dim_members)
    run = dates.where(F.col("member_key") == date_key(run_date)).select(
        F.col("member_key").alias("date_key"), "calendar_date", "previous_quarter_end_date")
    f = (dates.where(F.col("forecast_seq").isNotNull()
                     & (F.col("calendar_date") <= F.lit(run_date)))
         .select(F.max_by(F.struct("member_key", "calendar_date", "forecast_seq"),
                          F.col("calendar_date"))).scalar())
    return run.select("*", f["member_key"].alias("forecast_date_key"),
                      f["calendar_date"].alias("forecast_date"),
                      f["forecast_seq"].alias("forecast_seq"))


@dataclass(frozen=True)
class RunContext:
    run_date: dt.date
    date_key: int
    calendar_date: dt.date
    quarter_end: dt.date
    forecast_date_key: int | None
    forecast_date: dt.date | None
    forecast_seq: int | None

    @property
    def feed_date(self) -> dt.date:
        """First day of the month after the quarter end: the exposure feeds' date."""
        return first_of_next_month_py(self.quarter_end)


def resolve_context(dim_members: DataFrame, run_date: str | dt.date | None = None) -> RunContext:
    """Resolve the context to driver-side literals (one tiny job); the dates are then
    inlined into every scan filter so they reach the Parquet reader."""
    day = parse_iso_date(run_date) or DEFAULT_RUN_DATE
    rows = context_frame(dim_members, day).collect()
    if not rows:
        raise ValueError(f"run date {day} has no calendar member")
    r = rows[0]
    return RunContext(day, r["date_key"], r["calendar_date"], r["previous_quarter_end_date"],
                      r["forecast_date_key"], r["forecast_date"], r["forecast_seq"])


def date_context(spark: SparkSession, tables_dir: str | Tables,
                 run_date: str | dt.date | None = None) -> DataFrame:
    """The context row for ``run_date`` (default 2026-05-11); raises when the run date
    has no calendar member."""
    t = tables(spark, tables_dir)
    ctx = resolve_context(t.dim_members, run_date)
    return context_frame(t.dim_members, ctx.run_date)
