"""Calendar arithmetic used by the run-date context."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_iso_date(text: str | dt.date | None) -> dt.date | None:
    """Validate a ``yyyy-mm-dd`` job parameter; malformed text raises ``ValueError``."""
    if text is None or isinstance(text, dt.date):
        return text
    if not isinstance(text, str) or not _ISO_DATE.match(text):
        raise ValueError(f"date must be written yyyy-mm-dd, got {text!r}")
    return dt.date.fromisoformat(text)


def moment(ts: dt.datetime) -> Column:
    """A load time as a column, the same on machines of all time zones."""
    return F.lit(ts.isoformat(" ")).cast("timestamp_ntz")


def date_key(d: dt.date) -> int:
    """``yyyymmdd`` integer key of a date."""
    return d.year * 10000 + d.month * 100 + d.day


def quarter_end_before(d: dt.date) -> dt.date:
    """The last quarter end before a date; of a quarter end, the one before it."""
    return d.replace(month=d.month - (d.month - 1) % 3, day=1) - dt.timedelta(days=1)


def first_of_next_month_py(d: dt.date) -> dt.date:
    nxt = d.replace(day=28) + dt.timedelta(days=4)
    return nxt.replace(day=1)
