"""Bounded samples that reruns draw alike."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 16


def hashed_sample(df: DataFrame, column: str, rows: int) -> DataFrame:
    """The ``rows`` rows of ``df`` with the smallest hashes of ``column``; all, if there are no more.

    The hashes are counted first, so that only about as many rows as wanted
    leave their tasks, however many tasks there are.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(_BUCKETS))
    counts = df.groupBy(bucket.cast("int").alias("bucket")).count().orderBy("bucket").toArrow()
    enough = int(np.searchsorted(np.cumsum(counts["count"].to_numpy()), rows))
    if enough < len(counts):
        df = df.where(bucket <= counts["bucket"][enough].as_py())
    return df.orderBy(bucket, F.xxhash64(column)).limit(rows)
