"""Cubic-spline revaluation on a fixed knot grid, as plain column arithmetic.

Every grid row shares the same knots, so the spline's second derivatives (moments)
are a fixed linear map of the row's seven values: ``M = K @ y``.  ``K`` is solved once
on the driver from the knot spacing; evaluation is then a ``CASE`` over the segments
with no Python in the executed plan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate moves, in basis points, at which the sensitivity grid is given.
GRID_KNOTS = (-200.0, -100.0, -50.0, 0.0, 50.0, 100.0, 200.0)

BOUNDARIES = ("natural", "not-a-knot")


def moment_matrix(knots: Sequence[float], boundary: str = "natural") -> np.ndarray:
    """Matrix ``K`` with ``moments = K @ values`` for a cubic spline through ``knots``.

    ``natural``: zero second derivative at both end knots.
    ``not-a-knot``: third derivative continuous at the second and second-to-last knots.
    """
    if boundary not in BOUNDARIES:
        raise ValueError(f"boundary must be one of {BOUNDARIES}, got {boundary!r}")
    x = np.asarray(knots, dtype=float)
    n = len(x)
    if n < 4 or np.any(np.diff(x) <= 0):
        raise ValueError("need at least four strictly increasing knots")
    h = np.diff(x)
    a = np.zeros((n, n))
    b = np.zeros((n, n))
    for i in range(1, n - 1):
        a[i, i - 1] = h[i - 1]
        a[i, i] = 2.0 * (h[i - 1] + h[i])
        a[i, i + 1] = h[i]
        b[i, i - 1] = 6.0 / h[i - 1]
        b[i, i] = -6.0 / h[i - 1] - 6.0 / h[i]
        b[i, i + 1] = 6.0 / h[i]
    if boundary == "natural":
        a[0, 0] = 1.0
        a[n - 1, n - 1] = 1.0
    else:
        # (M1 - M0)/h0 = (M2 - M1)/h1 and the mirror condition at the right end.
        a[0, 0], a[0, 1], a[0, 2] = 1.0 / h[0], -1.0 / h[0] - 1.0 / h[1], 1.0 / h[1]
        a[n - 1, n - 3] = 1.0 / h[n - 3]
        a[n - 1, n - 2] = -1.0 / h[n - 3] - 1.0 / h[n - 2]
        a[n - 1, n - 1] = 1.0 / h[n - 2]
    return np.linalg.solve(a, b)


def _linear(coefs: Sequence[float], cols: Sequence[Column]) -> Column:
    expr = None
    for k, c in zip(coefs, cols):
        if abs(k) < 1e-15:
            continue
        term = c * F.lit(float(k))
        expr = term if expr is None else expr + term
    return expr if expr is not None else F.lit(0.0)


def moment_columns(values: Sequence[Column], knots: Sequence[float] = GRID_KNOTS,
                   boundary: str = "natural") -> list[Column]:
    """Second derivatives at each knot, as linear combinations of the value columns."""
    k = moment_matrix(knots, boundary)
    return [_linear(k[i], values) for i in range(len(knots))]


def evaluate(x: Column, values: Sequence[Column], moments: Sequence[Column],
             knots: Sequence[float] = GRID_KNOTS) -> Column:
    """Spline value at ``x``; the end cubic pieces continue beyond the outer knots.
    A null ``x`` or a null value in the segment gives null."""
    n = len(knots)

    def piece(i: int) -> Column:
        h = knots[i + 1] - knots[i]
        a = F.lit(knots[i + 1]) - x
        b = x - F.lit(knots[i])
        m0, m1 = moments[i], moments[i + 1]
        y0, y1 = values[i], values[i + 1]
        return ((m0 * a * a * a + m1 * b * b * b) / F.lit(6.0 * h)
                + (y0 / F.lit(h) - m0 * F.lit(h / 6.0)) * a
                + (y1 / F.lit(h) - m1 * F.lit(h / 6.0)) * b)

    expr = F.when(x < F.lit(knots[1]), piece(0))
    for i in range(1, n - 2):
        expr = expr.when(x < F.lit(knots[i + 1]), piece(i))
    return expr.when(x.isNotNull(), piece(n - 2))
