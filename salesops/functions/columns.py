"""Small helpers for turning names into columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(x) -> Column:
    """A column name or a ``Column``, as a ``Column``."""
    return x if isinstance(x, Column) else F.col(x)
