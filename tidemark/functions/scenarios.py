"""Parsing of sensitivity scenario labels such as ``Partial RF-50, all tenors up to 7yr``
or ``RF +200bps``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 26 scenario labels the forecast model accepts: partial shocks of -50, -100, +50
# and +100 bp up to 2, 5, 7, 10 and 20 years, then parallel shocks.
MODEL_SCENARIOS = (
    "Partial RF-50, all tenors up to 2yr",
    "Partial RF-50, all tenors up to 5yr",
    "Partial RF-50, all tenors up to 7yr",
    "Partial RF-50, all tenors up to 10yr",
    "Partial RF-50, all tenors up to 20yr",
    "Partial RF-100, all tenors up to 2yr",
    "Partial RF-100, all tenors up to 5yr",
    "Partial RF-100, all tenors up to 7yr",
    "Partial RF-100, all tenors up to 10yr",
    "Partial RF-100, all tenors up to 20yr",
    "Partial RF+50, all tenors up to 2yr",
    "Partial RF+50, all tenors up to 5yr",
    "Partial RF+50, all tenors up to 7yr",
    "Partial RF+50, all tenors up to 10yr",
    "Partial RF+50, all tenors up to 20yr",
    "Partial RF+100, all tenors up to 2yr",
    "Partial RF+100, all tenors up to 5yr",
    "Partial RF+100, all tenors up to 7yr",
    "Partial RF+100, all tenors up to 10yr",
    "Partial RF+100, all tenors up to 20yr",
    "RF +50bps",
    "RF +100bps",
    "RF +200bps",
    "RF -50bps",
    "RF -100bps",
    "RF -200bps",
)

# Tenor, in years, that a parallel shock stands for when it completes a partial curve.
TERMINAL_TENOR = 30


def shock_bp(label: Column) -> Column:
    """Signed integer right after ``RF`` and optional spaces; null when absent."""
    return F.regexp_extract(label, r"RF\s*([+-]?\d+)", 1).try_cast("int")


def max_tenor(label: Column) -> Column:
    """``N`` of the first ``up to Nyr``; null for parallel shocks."""
    return F.regexp_extract(label, r"up to (\d+)yr", 1).try_cast("int")


def scenario_kind(label: Column) -> Column:
    return F.when(label.startswith("Partial"), F.lit("PARTIAL")).otherwise(F.lit("RF"))
