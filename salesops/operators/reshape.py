"""Reshaping helpers for aggregated rows: long metric tables, shares and ranks.

Shares and ranks use a window without partitioning, which runs in a single
task; they are only ever applied to aggregated rows (one per region, rep or
category), never to raw data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesops.functions.numeric import round_half_even, safe_divide


def metrics_long(df: DataFrame, metrics: Iterable[str] | None = None, prefix: str = "") -> DataFrame:
    """Turn a metric record into ``(metric, value)`` rows in column order.

    Values become doubles (counts stay exact below 2**53) and NULL stays NULL.
    """
    metrics = list(metrics) if metrics is not None else df.columns
    wide = df.select(*[F.col(m).cast("double").alias(prefix + m) for m in metrics])
    return wide.unpivot([], [prefix + m for m in metrics], "metric", "value")


def share_of_total(df: DataFrame, value: str, name: str, digits: int = 2) -> DataFrame:
    """Add ``name``: each row's percentage of the column total, rounded half to even.

    The total covers the rows given; a zero total gives NULL.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(
        name, round_half_even(safe_divide(F.col(value), total) * F.lit(100.0), digits)
    )


def pct_of_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = ``r2(100 * value / total)`` over the rows given."""
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(
        name, round_half_even(safe_divide(F.col(value).cast("double") * F.lit(100.0), total), 2)
    )


def rank_by(df: DataFrame, value: str, name: str = "revenue_rank") -> DataFrame:
    """Add ``name``: 1 + the number of rows with a larger ``value`` (ties share 1, 1, 3)."""
    return df.withColumn(name, F.rank().over(Window.orderBy(F.desc(value))).cast("long"))
