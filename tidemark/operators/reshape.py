"""Reshaping between wide and long forms."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exposure tenor columns: ``dv01_<months>m`` (case-insensitive).
TENOR_COLUMN = r"^dv01_(\d+)m$"


def tenor_columns(df: DataFrame, pattern: str = TENOR_COLUMN) -> list[tuple[str, int]]:
    """``(column, months)`` for every column whose name encodes a tenor in months."""
    rx = re.compile(pattern, re.IGNORECASE)
    out = []
    for name in df.columns:
        m = rx.match(name)
        if m:
            out.append((name, int(m.group(1))))
    return out


def unpivot_tenors(df: DataFrame, ids: Sequence[Column | str], value: str = "dv01",
                   pattern: str = TENOR_COLUMN) -> DataFrame:
    """One row per input row and tenor column, with ``tenor`` = months / 12 and the cell
    as a double (null cells kept).  Raises when no column encodes a tenor."""
    cols = tenor_columns(df, pattern)
    if not cols:
        raise ValueError("input has no tenor columns")
    cells = F.array(*[F.struct(F.lit(months / 12.0).alias("tenor"),
                               F.col(name).cast("double").alias(value))
                      for name, months in cols])
    return df.select(*ids, F.inline(cells))


def join_on_keys(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
                 ) -> DataFrame:
    """Join on equal ``keys`` where null equals null (keys of a group table derived from
    ``df`` itself; ``other``'s key columns are renamed first, so self-joins resolve)."""
    ren = other.select(*[F.col(c).alias(f"_key_{c}") if c in keys else F.col(c)
                         for c in other.columns])
    cond = None
    for c in keys:
        e = df[c].eqNullSafe(ren[f"_key_{c}"])
        cond = e if cond is None else cond & e
    out = df.join(ren, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_key_{c}" for c in keys])
