"""Straight lines between the points of a curve, and medians, as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_line(points: Column, at: Column) -> Column:
    """The value at tenor ``at`` on the straight line between the nearest ``points``, an array of
    (tenor, value) in order of tenor; beyond the first or last point it is that point's value."""
    below = F.try_element_at(F.filter(points, lambda p: p["tenor"] <= at), F.lit(-1))
    above = F.get(F.filter(points, lambda p: p["tenor"] >= at), F.lit(0))
    share = F.try_divide(at - below["tenor"], above["tenor"] - below["tenor"])
    between = below["value"] + (above["value"] - below["value"]) * F.coalesce(share, F.lit(0.0))
    return F.coalesce(between, below["value"], above["value"])


def median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two; null if it is empty."""
    ordered = F.array_sort(values)
    last = F.size(values) - 1
    return (F.get(ordered, F.floor(last / 2).cast("int")) + F.get(ordered, F.ceil(last / 2).cast("int"))) / 2
