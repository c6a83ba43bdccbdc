"""Rounding and ratio expressions shared by every report.

Reports round to a fixed number of decimals with ties going to the even
neighbour, the way NumPy rounds: the value is scaled, rounded with ``rint``
and scaled back, all on doubles.  Divisions never fail: a zero or null
divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesops.functions.columns import as_column


def round_half_even(x, digits: int = 2) -> Column:
    """``x`` rounded half to even at ``digits`` decimals, as a double.

    Adding ``0.0`` turns a negative zero into a positive one.
    """
    scale = float(10**digits)
    return F.rint(as_column(x).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r2(x) -> Column:
    """Round half to even at two decimals."""
    return round_half_even(x, 2)


def safe_divide(a, b) -> Column:
    """``a / b`` on doubles, NULL when ``b`` is zero or null."""
    return F.try_divide(as_column(a).cast("double"), as_column(b).cast("double"))


def ratio(a, b) -> Column:
    """``r2(a / b)``; NULL for a zero or null divisor."""
    return r2(safe_divide(a, b))


def pct(a, b) -> Column:
    """Percentage ``r2(100 * a / b)``; NULL for a zero or null divisor."""
    return r2(safe_divide(as_column(a).cast("double") * F.lit(100.0), b))


def rate(a, b, digits: int = 2) -> Column:
    """Conversion rate ``a / b * 100`` rounded at ``digits``; divides first."""
    return round_half_even(safe_divide(a, b) * F.lit(100.0), digits)


def growth(current, previous) -> Column:
    """Growth of ``current`` over ``previous`` in percent: ``pct(a - b, b)``."""
    return pct(as_column(current) - as_column(previous), previous)


def money(x) -> Column:
    """A money sum as a double; exact decimal sums keep every cent."""
    return as_column(x).cast("double")


def sum_or_zero(x) -> Column:
    """Sum that skips nulls and is 0, not NULL, over no values."""
    return F.coalesce(F.sum(as_column(x)), F.lit(0))
