"""Newest-load reads.

Every raw table is append-only: a *load* is all rows sharing one ``ingestion_ts``
within a business date, and a newer load of the same slice replaces the older one.
The helpers here keep the plan lazy: a global newest load is a scalar subquery, and a
newest load per key is a semi join against the (tiny) per-key maximum, which is
broadcast so the large side is never shuffled on a possibly skewed key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import moment, parse_iso_date

LOAD_TS = "ingestion_ts"


def newest_load(df: DataFrame, where: Column | None = None, ts: str = LOAD_TS) -> DataFrame:
    """Rows of ``df`` (optionally filtered) whose load time is the greatest within the
    filtered slice.  An empty slice gives no rows."""
    d = df.where(where) if where is not None else df
    return d.where(F.col(ts) == d.select(F.max(ts)).scalar())


def newest_load_per(df: DataFrame, keys: Sequence[str], where: Column | None = None,
                    ts: str = LOAD_TS, earliest: bool = False) -> DataFrame:
    """Per value of ``keys`` (nulls a group of their own), the rows of its newest load, or
    with ``earliest`` of its first one.

    The load times per key hold one row per key value (feeds, business dates, file parts:
    calendar-bounded, not data-bounded), so they are broadcast into a semi join.
    """
    d = df.where(where) if where is not None else df
    latest = d.groupBy(*keys).agg((F.min(ts) if earliest else F.max(ts)).alias("_newest"))
    cond = [d[k].eqNullSafe(latest[k]) for k in keys] + [d[ts] == latest["_newest"]]
    return d.join(F.broadcast(latest), cond, "left_semi")


def latest_period(df: DataFrame, date_col: str, on: str | dt.date | None = None,
                  ts: str = LOAD_TS) -> DataFrame:
    """Rows of the given business date (``yyyy-mm-dd``; default the greatest date
    present) at that date's newest load.  Malformed date text raises ``ValueError``."""
    day = parse_iso_date(on)
    if day is None:
        target = df.select(F.max(date_col)).scalar()
    else:
        target = F.lit(day)
    return newest_load(df, F.col(date_col) == target, ts)


def latest_per_part(df: DataFrame, part: Column, date_col: str, part_col: str = "part",
                    ts: str = LOAD_TS) -> DataFrame:
    """A feed that arrives in parts: for each part (rows where ``part`` is null are
    ignored), the newest load of that part's own greatest business date."""
    d = df.withColumn(part_col, part).where(F.col(part_col).isNotNull())
    newest = (d.groupBy(part_col)
              .agg(F.max(F.struct(F.col(date_col).alias("d"), F.col(ts).alias("t"))).alias("m"))
              .select(part_col, F.col("m.d").alias("_d"), F.col("m.t").alias("_t")))
    cond = [d[part_col] == newest[part_col], d[date_col] == newest["_d"], d[ts] == newest["_t"]]
    return d.join(F.broadcast(newest), cond, "left_semi")


def incremental_scan(df: DataFrame, mark, ts: str = LOAD_TS) -> DataFrame:
    """Rows loaded strictly after the high-water mark ``mark`` (a timestamp, a
    timestamp column/subquery, or None for "no mark": every row)."""
    if mark is None:
        return df
    m = mark if isinstance(mark, Column) else moment(mark).cast(df.schema[ts].dataType)
    return df.where(m.isNull() | (F.col(ts) > m))
