"""Per-group distributions: exact and approximate percentiles, histograms, densities.

None of these gathers a group's values into one list.  Exact percentiles
narrow the wanted ranks down to a few whole-number buckets with a running
count over per-bucket counts, then count distinct values only inside those
buckets.  Histograms and densities count equal values first, join each with
its group's bounds (one small row per group) and aggregate partial counts or
kernel sums, so a group holding a third of all rows is spread over every
task that holds its rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PROBS = (0.25, 0.5, 0.9)


def exact_percentiles(
    df: DataFrame, key: str, value: str, probs: Sequence[float] = DEFAULT_PROBS,
    names: Sequence[str] | None = None, bucket_width: float | None = None,
) -> DataFrame:
    """Per ``key``: the linear-interpolation percentile of ``value`` at each prob.

    Percentile ``p`` of ``n`` sorted values ``v0 .. v(n-1)`` sits at position
    ``(n - 1) * p``: ``v[f] + (v[f+1] - v[f]) * (pos - f)`` with ``f`` its floor
    (NumPy's default method).  NULL keys and values drop.  The arithmetic stays
    in DECIMAL when ``value`` is DECIMAL, so results are exact before rounding.

    No group is ever gathered in one place.  A first pass counts values per
    (key, whole-number bucket) and finds, with a running count over buckets,
    the few buckets holding the wanted ranks; a second pass reads only those
    buckets, counts their distinct values and walks a running count inside
    each bucket.  The largest sort is over one key's buckets, not its rows.
    ``bucket_width`` (default 1) sets the bucket size; widen it for values
    such as row numbers that are spread over a large range.
    """
    names = list(names) if names is not None else [f"p{int(round(p * 100))}" for p in probs]
    values = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        key, value, F.floor(F.col(value) / F.lit(float(bucket_width or 1))).alias("_bucket")
    )
    per_bucket = values.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = per_bucket.select(
        key, "_bucket", "_c",
        (F.sum("_c").over(by_bucket) - F.col("_c")).alias("_before"),
        F.sum("_c").over(Window.partitionBy(key)).alias("_n"),
    )
    wanted = []
    for i, p in enumerate(probs):
        # Positions in DECIMAL, so whole positions are never off by a rounding error.
        pos = (F.col("_n") - 1).cast("decimal(20,0)") * F.lit(str(p)).cast("decimal(12,10)")
        wanted.append(F.struct(F.lit(i).alias("i"), F.lit("a").alias("end"), F.floor(pos).alias("r"), (pos - F.floor(pos)).alias("t")))
        wanted.append(F.struct(F.lit(i).alias("i"), F.lit("b").alias("end"), F.ceil(pos).alias("r"), (pos - F.floor(pos)).alias("t")))
    targets = (
        buckets.select(key, "_bucket", "_c", "_before", F.explode(F.array(*wanted)).alias("_w"))
        .where((F.col("_before") <= F.col("_w.r")) & (F.col("_w.r") < F.col("_before") + F.col("_c")))
        .select(key, "_bucket", "_before", "_w.*")
    )
    in_targets = values.join(targets.select(key, "_bucket").distinct(), [key, "_bucket"], "left_semi")
    per_value = in_targets.groupBy(key, "_bucket", value).agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(key, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.select(key, "_bucket", value, "_c", (F.sum("_c").over(by_value) - F.col("_c")).alias("_lo"))
    hits = (
        ranked.join(targets, [key, "_bucket"])
        .where(
            (F.col("_before") + F.col("_lo") <= F.col("r"))
            & (F.col("r") < F.col("_before") + F.col("_lo") + F.col("_c"))
        )
    )
    picked = hits.groupBy(key).agg(
        *[
            F.max(F.when((F.col("i") == i) & (F.col("end") == end), F.col(value))).alias(f"_{end}{i}")
            for i in range(len(probs))
            for end in ("a", "b")
        ],
        *[F.max(F.when(F.col("i") == i, F.col("t"))).alias(f"_t{i}") for i in range(len(probs))],
    )
    out = [F.col(key)]
    for i, name in enumerate(names):
        a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
        out.append((a + (b - a) * F.col(f"_t{i}")).alias(name))
    return picked.select(*out)


def approx_percentiles(
    df: DataFrame, key: str, value: str, probs: Sequence[float] = DEFAULT_PROBS,
    names: Sequence[str] | None = None, accuracy: int = 10_000,
) -> DataFrame:
    """Per ``key``: percentiles from a mergeable sketch, rank error ``1/accuracy``.

    Each result is one of the group's values, with type of ``value``.  Memory
    per group is bounded by ``accuracy``, however large the group.
    """
    names = list(names) if names is not None else [f"p{int(round(p * 100))}" for p in probs]
    agg = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    )
    return agg.select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def quantile_sketches(
    df: DataFrame, keys: Sequence[str], cents: str, k: int = 4096
) -> DataFrame:
    """One KLL quantile sketch per ``keys`` group over the whole-number column ``cents``.

    Sketches merge without re-reading data, so per-period sketches (for
    example one per month) can be stored and combined for any range later.
    With ``k = 4096`` the rank error stays below about 0.1% of the values.
    """
    return (
        df.where(F.col(cents).isNotNull() & F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(F.kll_sketch_agg_bigint(cents, k).alias("sketch"))
    )


def quantiles_from_sketches(
    sketches: DataFrame, key: str | list[str], probs: Sequence[float] = DEFAULT_PROBS, names: Sequence[str] | None = None
) -> DataFrame:
    """Per ``key`` (one column or more): merge its sketches and read the quantiles; each is one of the values."""
    keys = [key] if isinstance(key, str) else key
    names = list(names) if names is not None else [f"p{int(round(p * 100))}" for p in probs]
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_bigint("sketch").alias("_merged"))
    q = F.kll_sketch_get_quantile_bigint("_merged", F.array(*[F.lit(float(p)) for p in probs]))
    return merged.select(*keys, *[q[i].alias(n) for i, n in enumerate(names)])


def group_bounds(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: count, min, max and sample standard deviation of ``value`` (as doubles)."""
    v = F.col(value).cast("double")
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(
            F.count(v).alias("_n"),
            F.min(v).alias("_a"),
            F.max(v).alias("_b"),
            F.stddev_samp(v).alias("_s"),
        )
    )


def _bounds_side(stats: DataFrame, colocated: bool) -> DataFrame:
    # Rows already partitioned by the key meet their group's bounds in place:
    # a hash join on the small side needs neither a shuffle nor a sort.
    return stats.hint("shuffle_hash") if colocated else stats


def _weighted_values(df: DataFrame, key: str, value: str, colocated: bool) -> DataFrame:
    """The values of each group as doubles ``_v`` with their counts ``_c``.

    Equal values are counted first, so that a large group shuffles its
    distinct values instead of its rows.  Colocated rows need no shuffle and
    pass as they are.
    """
    values = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, F.col(value).cast("double").alias("_v"))
    if colocated:
        return values.withColumn("_c", F.lit(1).cast("long"))
    return values.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c"))


def _on_every_step(sums: DataFrame, keys: list[str], step: str, total: str, steps: int) -> DataFrame:
    """A row for each ``step`` from 1 to ``steps`` of each group, with ``total`` NULL where ``sums`` has none.

    The steps a group has, at most ``steps``, are gathered in a map and laid
    out from it, so the full grid is joined with nothing.
    """
    known = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(step, total))).alias("_known"))
    laid_out = known.select(*keys, "_known", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias(step))
    return laid_out.select(*keys, step, F.col("_known")[F.col(step)].alias(total))


def grouped_histogram(
    df: DataFrame, key: str, value: str, bins: int = 40, colocated: bool = False
) -> DataFrame:
    """Per ``key``, ``bins`` equal-width bins from the group's min to max.

    Rows ``bin`` (1..bins), ``bin_start``, ``bin_end``, ``frequency``.  The max
    falls in the last bin, empty bins show 0, and a constant group spans its
    value +/- 0.5.  Frequencies sum to the group's value count.  Pass
    ``colocated=True`` when ``df`` is already hash-partitioned by ``key``.
    """
    constant = F.col("_a") == F.col("_b")
    edges = group_bounds(df, key, value).select(
        key,
        F.when(constant, F.col("_a") - 0.5).otherwise(F.col("_a")).alias("_lo"),
        F.when(constant, F.col("_b") + 0.5).otherwise(F.col("_b")).alias("_hi"),
    ).select(key, "_lo", ((F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).alias("_w"))
    position = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1
    binned = (
        _weighted_values(df, key, value, colocated)
        .join(_bounds_side(edges, colocated), key)
        .select(key, "_lo", "_w", F.least(position, F.lit(bins)).cast("int").alias("bin"), "_c")
        .groupBy(key, "_lo", "_w", "bin")
        .agg(F.sum("_c").alias("frequency"))
    )
    return _on_every_step(binned, [key, "_lo", "_w"], "bin", "frequency", bins).select(
        key,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
    )


def grouped_density(
    df: DataFrame, key: str, value: str, points: int = 200, bins: int = 40
) -> DataFrame:
    """Per ``key``, a Gaussian kernel density on ``points`` even grid points, min to max.

    Bandwidth is Scott's rule, ``h = s * n ** (-1/5)``.  Rows ``point``,
    ``x``, ``density`` and ``scaled_count = density * n * (max - min) / bins``
    (the curve drawn over a ``bins``-bin histogram).  Groups with fewer than
    two values or no spread give no rows.  Every distinct value meets every
    grid point of its group, weighed by how often it occurs: the kernel terms
    are summed with partial aggregation, so the work spreads over many tasks.
    """
    stats = (
        group_bounds(df, key, value)
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    )
    x = F.col("_a") + (F.col("point") - 1) * (F.col("_b") - F.col("_a")) / F.lit(float(points - 1))
    terms = (
        _weighted_values(df, key, value, colocated=False)
        .join(stats.select(key, "_a", "_b", "_h"), key)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
        .select(key, "point", (F.col("_c") * F.exp(-F.pow((x - F.col("_v")) / F.col("_h"), 2) / 2)).alias("_k"))
        .groupBy(key, "point")
        .agg(F.sum("_k").alias("_ksum"))
    )
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    density = F.col("_ksum") / norm
    return terms.join(stats, key).select(
        key,
        F.col("point").cast("int"),
        x.alias("x"),
        density.alias("density"),
        (density * F.col("_n") * (F.col("_b") - F.col("_a")) / F.lit(float(bins))).alias("scaled_count"),
    )


def binned_density(
    df: DataFrame, key: str, value: str, points: int = 200, bins: int = 40,
    grid_bins: int = 256, colocated: bool = False, reach: float = 8.0,
) -> DataFrame:
    """``grouped_density`` computed from a fine histogram, for very large groups.

    Values are first counted in ``grid_bins`` equal-width bins per group; each
    bin's count then weighs one kernel centred on the bin's middle, evaluated
    at the grid points within ``reach`` bandwidths of it (farther terms are
    below ``exp(-reach**2 / 2)`` of a peak).  The work per group is at most
    ``grid_bins * points`` instead of ``n * points``; the error stays far
    below the bandwidth when ``grid_bins`` is well above ``(max - min) / h``.
    Output columns are those of ``grouped_density``.
    """
    stats = (
        group_bounds(df, key, value)
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .withColumn("_w", (F.col("_b") - F.col("_a")) / F.lit(float(grid_bins)))
    )
    carried = [key, "_a", "_b", "_n", "_h", "_w"]
    position = F.floor((F.col("_v") - F.col("_a")) / F.col("_w"))
    fine = (
        _weighted_values(df, key, value, colocated)
        .join(_bounds_side(stats.select(*carried), colocated), key)
        .select(*carried, F.least(position, F.lit(grid_bins - 1)).alias("_bin"), "_c")
        .groupBy(*carried, "_bin")
        .agg(F.sum("_c").alias("_c"))
    )
    span = F.col("_b") - F.col("_a")
    x = F.col("_a") + (F.col("point") - 1) * span / F.lit(float(points - 1))
    centre = F.col("_a") + (F.col("_bin") + 0.5) * F.col("_w")

    def grid_index(t):
        return F.lit(1.0) + (t - F.col("_a")) * F.lit(float(points - 1)) / span

    first = F.greatest(F.ceil(grid_index(centre - F.col("_h") * reach)), F.lit(1)).cast("int")
    last = F.least(F.floor(grid_index(centre + F.col("_h") * reach)), F.lit(points)).cast("int")
    near = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    terms = (
        fine.select("*", F.explode(near).alias("point"))
        .select(*carried, "point", (F.col("_c") * F.exp(-F.pow((x - centre) / F.col("_h"), 2) / 2)).alias("_k"))
        .groupBy(*carried, "point")
        .agg(F.sum("_k").alias("_ksum"))
    )
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    density = F.coalesce(F.col("_ksum"), F.lit(0.0)) / norm
    return _on_every_step(terms, carried, "point", "_ksum", points).select(
        key,
        "point",
        x.alias("x"),
        density.alias("density"),
        (density * F.col("_n") * span / F.lit(float(bins))).alias("scaled_count"),
    )
