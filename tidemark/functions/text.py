"""Cleaning of raw codes, ids and names.

Raw feeds carry padded, mixed-case codes, ids stored as text and fake nulls
("null", "NaN", ""). These helpers turn them into join keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that stand for a missing value in the hierarchy feeds.
FAKE_NULLS = ("null", "nan", "")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: Column | str) -> Column:
    """Currency, program and rating codes: spaces trimmed, upper case; null stays null."""
    return F.upper(F.trim(_c(c)))


def normalize_name(c: Column | str) -> Column:
    """Canonical portfolio or segment name: upper case, runs of spaces and hyphens
    collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.upper(_c(c)), r"[ \-]+", " "))


def int_text(c: Column | str, type_: str = "int") -> Column:
    """Integer written as (possibly padded) text, else null (``N/A``, ``12.5``, overflow)."""
    t = F.trim(_c(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_))


def default_if_blank(c: Column | str, default: Column) -> Column:
    """Replace null and the fake nulls (any case, untrimmed) by ``default``."""
    c = _c(c)
    return F.when(c.isNotNull() & ~F.lower(c).isin(*FAKE_NULLS), c).otherwise(default)


def recode(c: Column | str, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Exact-value mapping; unmatched values (and null) give ``default`` (null if omitted)."""
    c = _c(c)
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(c == src, F.lit(dst)) if expr is None
                else expr.when(c == src, F.lit(dst)))
    if expr is None:
        return default if default is not None else F.lit(None).cast("string")
    return expr.otherwise(default) if default is not None else expr


def classify_contains(c: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    """First case-insensitive substring match wins; null when none matches."""
    low = F.lower(_c(c))
    expr = None
    for needle, label in rules:
        cond = low.contains(needle.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")
