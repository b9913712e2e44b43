"""Cost-curve expressions over array columns (higher-order functions, JVM-side).

A heat curve is two aligned arrays: output points ``xs`` (MW, ascending) and
the *total* heat input at each point ``hs`` (MMBtu/h).  Segments may be flat.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def curve_ok(xs, hs, min_points: int = 1) -> Column:
    xs, hs = _c(xs), _c(hs)
    return (xs.isNotNull() & hs.isNotNull() & (F.size(xs) == F.size(hs))
            & (F.size(xs) >= F.lit(min_points)))


def heat_at(xs, hs, mw) -> Column:
    """Heat input at output ``mw``: 0 at mw 0, linear between points, null outside the curve."""
    return F.when(_c(mw) == 0, F.lit(0.0)).otherwise(between_points(xs, hs, mw))


def between_points(xs, hs, mw) -> Column:
    """The curve at ``mw``, linear between its points and null outside them."""
    xs, hs, mw = _c(xs), _c(hs), _c(mw)
    n = F.size(xs)
    hits = F.filter(F.sequence(F.lit(0), n - 2),
                    lambda i: (F.get(xs, i) <= mw) & (mw <= F.get(xs, i + 1)))
    i = F.get(hits, 0)
    x0, x1, h0, h1 = F.get(xs, i), F.get(xs, i + 1), F.get(hs, i), F.get(hs, i + 1)
    interp = F.when(x1 == x0, h0).otherwise(h0 + (mw - x0) * (h1 - h0) / (x1 - x0))
    return (F.when(curve_ok(xs, hs, 2), interp)
            .when(curve_ok(xs, hs, 1) & (F.get(xs, 0) == mw), F.get(hs, 0)))


def heat_of_any_form(xs, hs, a0, a1, a2, mw) -> Column:
    """Heat input at output ``mw`` from curve points, or else from a fitted curve a0 + a1 mw + a2 mw².

    Without ``a2`` the fitted curve is linear.  Null outside the points, and for units without either form.
    """
    return F.when(_c(mw) == 0, F.lit(0.0)).when(curve_ok(xs, hs), between_points(xs, hs, mw)).otherwise(fitted_heat(a0, a1, a2, mw))


def fitted_heat(a0, a1, a2, mw) -> Column:
    a0, a1, a2, mw = _c(a0), _c(a1), _c(a2), _c(mw)
    return F.coalesce(a0, F.lit(0.0)) + a1 * mw + F.coalesce(a2, F.lit(0.0)) * mw * mw


def segments(xs, hs) -> Column:
    """Array of segment structs (segment, mw_from, mw_to, heat_from, heat_to), 1-based."""
    xs, hs = _c(xs), _c(hs)
    return F.transform(
        F.sequence(F.lit(1), F.size(xs) - 1),
        lambda i: F.struct(i.alias("segment"), F.get(xs, i - 1).alias("mw_from"),
                           F.get(xs, i).alias("mw_to"), F.get(hs, i - 1).alias("heat_from"),
                           F.get(hs, i).alias("heat_to")))


def cumulative_cost_points(breakpoints, prices, initial_cost) -> Column:
    """Step offer (n + 1 breakpoints, n prices, initial cost) to n + 1 cumulative (mw, cost) points."""
    bp, pr, c0 = _c(breakpoints), _c(prices), _c(initial_cost)
    increments = F.transform(F.sequence(F.lit(0), F.size(pr) - 1),
                             lambda j: F.get(pr, j) * (F.get(bp, j + 1) - F.get(bp, j)))
    return F.transform(
        F.sequence(F.lit(1), F.size(bp)),
        lambda k: F.struct(F.get(bp, k - 1).alias("mw"),
                           (c0 + F.aggregate(F.slice(increments, 1, k - 1), F.lit(0.0),
                                             lambda acc, x: acc + x)).alias("cost")))
