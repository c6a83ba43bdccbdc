"""Prospect simulation laws, and per-group distributions against NumPy brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from salesops.operators.distributions import (
    approx_percentiles,
    binned_density,
    exact_percentiles,
    grouped_density,
    grouped_histogram,
)
from salesops.sources.schemas import HOTEL_PROSPECTS

CEILINGS = (0.05, 0.008, 0.03)
MAX_FACTOR = (1 + CEILINGS[0]) * (1 + CEILINGS[1]) * (1 + CEILINGS[2])


def _prospects(spark):
    # Hotels made up for the test.
    rows = [
        (1, "Hotel A", "a.example", "Rome", 100, 100.0, 0.75),
        (2, "Hotel B", "b.example", "Rome", 50, 80.0, 0.0),
        (3, "Hotel C", None, "Oslo", 10, 120.0, 0.99),
        (4, None, None, None, None, 90.0, 0.5),
        (5, "Hotel E", "e.example", "Oslo", 20, 70.0, 72.5),
    ]
    return spark.createDataFrame(rows, HOTEL_PROSPECTS)


def _values(spark):
    rng = np.random.default_rng(7)
    rows = [("a", float(v)) for v in rng.lognormal(5, 1, 3001)]
    rows += [("b", float(v)) for v in (1.0, 2.0, 4.0, 8.0, 16.0, 33.0)]
    rows += [("c", 5.0), ("c", 5.0), ("d", 2.5), (None, 1.0), ("a", None)]
    rows += [("e", float(v)) for v in rng.integers(0, 50, 400)]
    return spark.createDataFrame(rows, "k string, v double"), rows


def test_exact_percentiles_match_numpy(spark):
    df, rows = _values(spark)
    got = {r.k: r for r in exact_percentiles(df.withColumn("v", F.col("v").cast("decimal(20,6)")), "k", "v").collect()}
    assert set(got) == {"a", "b", "c", "d", "e"}
    assert [float(got["b"].p25), float(got["b"].p50), float(got["b"].p90)] == [2.5, 6.0, 24.5]
    for key in ("a", "e"):
        values = np.array([v for k, v in rows if k == key and v is not None])
        q = np.percentile(values.round(6), [25, 50, 90])
        assert [float(got[key].p25), float(got[key].p50), float(got[key].p90)] == pytest.approx(list(q), abs=1e-6)


def test_approx_percentiles_stay_within_rank_error(spark):
    df, rows = _values(spark)
    got = {r.k: r for r in approx_percentiles(df, "k", "v").collect()}
    values = np.sort([v for k, v in rows if k == "a" and v is not None])
    n = len(values)
    for p, col in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90")):
        ranks = np.nonzero(values == getattr(got["a"], col))[0] + 1
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_histogram_matches_numpy(spark):
    df, rows = _values(spark)
    got = grouped_histogram(df, "k", "v", 40).toPandas()
    for key in ("a", "b", "c", "e"):
        values = np.array([v for k, v in rows if k == key and v is not None])
        lo, hi = values.min(), values.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, edges = np.histogram(values, bins=40, range=(lo, hi))
        mine = got[got.k == key].sort_values("bin")
        assert list(mine.frequency) == list(counts)
        assert np.allclose(mine.bin_start, edges[:-1]) and np.allclose(mine.bin_end, edges[1:])


def _numpy_density(values, points=200, bins=40):
    n, a, b = len(values), values.min(), values.max()
    h = values.std(ddof=1) * n ** (-0.2)
    x = a + np.arange(points) * (b - a) / (points - 1)
    dens = np.exp(-(((x[:, None] - values[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return x, dens, dens * n * (b - a) / bins


def test_density_matches_numpy_brute_force(spark):
    df, rows = _values(spark)
    got = grouped_density(df, "k", "v").toPandas()
    assert set(got.k) == {"a", "b", "e"}
    for key in ("a", "b"):
        values = np.array([v for k, v in rows if k == key and v is not None])
        x, dens, scaled = _numpy_density(values)
        mine = got[got.k == key].sort_values("point")
        assert np.allclose(mine.x, x) and np.allclose(mine.density, dens, rtol=1e-9)
        assert np.allclose(mine.scaled_count, scaled, rtol=1e-9)


def test_binned_density_is_close_to_exact(spark):
    df, rows = _values(spark)
    got = binned_density(df, "k", "v", grid_bins=1024).toPandas()
    values = np.array([v for k, v in rows if k == "a" and v is not None])
    _x, _dens, scaled = _numpy_density(values)
    mine = got[got.k == "a"].sort_values("point")
    assert np.max(np.abs(mine.scaled_count.to_numpy() - scaled)) <= 0.02 * scaled.max()
