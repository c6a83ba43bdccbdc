"""Joins that stay even when a few keys hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.sources.workspace import written


def lookup(rows: DataFrame, values: DataFrame, keys: Sequence[str], heavy: int = 1_000_000) -> DataFrame:
    """``rows`` with the columns of ``values``, which has at most one row per combination of ``keys``.

    An inner join: rows whose keys are NULL or unknown drop out.  Keys with more
    than ``heavy`` rows would each end in one task, so their rows stay where
    they are and their values are broadcast: one for every ``heavy`` rows at
    most.  All others are joined by a shuffle.
    """
    keys = list(keys)
    often = F.broadcast(rows.groupBy(*keys).count().where(F.col("count") > heavy).select(*keys))
    shuffled = rows.join(often, keys, "left_anti").join(values, keys)
    return shuffled.unionByName(rows.join(F.broadcast(values.join(often, keys, "left_semi")), keys))


def small_side(values: DataFrame, rows: int = 100_000) -> DataFrame:
    """``values`` computed once, and marked for broadcast if they turn out to be ``rows`` at most."""
    values = written(values, "small-side")
    return F.broadcast(values) if values.count() <= rows else values
