"""Near-duplicate vectors, found with a pruned neighbour graph.

Identical vectors are one to the graph, which would lose links at distance 0,
and count again in the result.  Vectors go to the shards of their nearest
centres, so that shards overlap; centres close enough for links between them
share one shard.
Each shard links its vectors to close neighbours in differing directions
(robust pruning), and a vector's neighbours from all its shards are put
together into one flat graph.  A search walks greedily from a shard's medoid to
the nearest vectors it can find, then spreads over the graph as long as it
meets vectors in range.  Every link is checked in double precision and counts
once, in the first shard that both its ends are in.  An audit compares some
vectors with all others; if too few links were found, shards overlap more.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.llm.components import connected_components
from salesops.llm.samples import hashed_sample
from salesops.llm.staging import staged


def unit_vectors(column: pa.Array, size: int | None = None) -> tuple[np.ndarray | list, np.ndarray]:
    """The usable vectors of an array column as unit rows in double precision, and their positions.

    Null and zero vectors, those with null or non-finite components and those
    without ``size`` components are left out.
    """
    rows, places = [], []
    for i, value in enumerate(column):
        if value.is_valid and len(value) and (size is None or len(value) == size) and value.values.null_count == 0:
            row = value.values.to_numpy().astype(np.float64)
            top = np.abs(row).max()
            if np.isfinite(top) and top > 0:
                rows.append(row / top)
                places.append(i)
    if not rows or size is None:
        return rows, np.array(places, int)
    rows = np.array(rows) + 0.0  # -0.0 becomes 0.0, so that equal vectors have equal bytes
    return rows / np.sqrt((rows**2).sum(1, keepdims=True)), np.array(places, int)


def centres(sample: np.ndarray, k: int, rounds: int = 6) -> np.ndarray:
    """``k`` centres of the unit vectors of ``sample`` by spherical k-means."""
    found = sample[np.random.default_rng(7).choice(len(sample), min(k, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), found)
    return found


def joined_centres(found: np.ndarray, least: float) -> np.ndarray:
    """A number for each centre, 0 and up; chains of centres with a cosine of ``least`` or more share theirs."""
    near = found @ found.T >= least
    np.fill_diagonal(near, True)
    label = np.arange(len(found))
    while True:
        lower = np.where(near, label, len(found)).min(1)
        if (lower == label).all():
            return np.unique(label, return_inverse=True)[1]
        label = lower


def pruned_neighbours(x: np.ndarray, degree: int, candidates: int, slack: float) -> np.ndarray:
    """For each row of ``x``, up to ``degree`` neighbours; -1 fills up.

    Of the nearest ``candidates`` the closest is taken, then those drop out
    that are closer to it than to the vector by the factor ``slack``, and so on.
    """
    n = len(x)
    near = (x @ x.T).astype(np.float32)
    np.fill_diagonal(near, -2)
    width = min(candidates, n - 1)
    if width < 1:
        return np.full((n, 1), -1)
    others = np.argpartition(-near, width - 1, axis=1)[:, :width]
    apart = np.maximum(0, 1 - np.take_along_axis(near, others, 1))
    alive, rows = np.ones(others.shape, bool), np.arange(n)
    out = np.full((n, min(degree, width)), -1)
    for k in range(out.shape[1]):
        best = np.where(alive, apart, np.inf).argmin(1)
        some = alive[rows, best]
        chosen = others[rows, best]
        out[some, k] = chosen[some]
        alive[rows, best] = False
        alive &= slack * (1 - near[chosen[:, None], others]) > apart
    return out


def range_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
    """Which rows of ``x`` have a cosine of ``least`` or more with each query row: a (query, row) matrix.

    ``graph`` has each row's neighbours, with -1 for none.
    """
    n, q = len(x), len(queries)
    seen = np.zeros((q, n), bool)
    linked = np.zeros((q, n), bool)
    medoid = int((x @ x.mean(0)).argmax())
    each = np.arange(q)
    near = np.full((q, beam), -2.0)
    nodes = np.full((q, beam), medoid)
    near[:, 0] = x[queries] @ x[medoid]
    seen[:, medoid] = True
    fresh = np.zeros((q, beam), bool)
    fresh[:, 0] = True
    while fresh.any():  # open the best node of each beam that is not open yet
        best = np.where(fresh, near, -3.0).argmax(1)
        going = fresh[each, best]
        fresh[each, best] = False
        steps = graph[nodes[each, best]]
        new = (steps >= 0) & going[:, None] & ~seen[each[:, None], steps]
        a, b = np.nonzero(new)
        seen[a, steps[a, b]] = True
        found = np.full(steps.shape, -2.0)
        found[a, b] = np.einsum("ij,ij->i", x[queries[a]], x[steps[a, b]])
        near, nodes, fresh = (np.concatenate(p, 1) for p in ((near, found), (nodes, steps), (fresh, new)))
        top = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        near, nodes, fresh = (np.take_along_axis(p, top, 1) for p in (near, nodes, fresh))
    a, b = np.nonzero(near >= least)
    start, where = np.append(a, each), np.append(nodes[a, b], queries)
    seen[:] = False
    while len(start):  # spread from everything in range
        key = np.unique(start * n + where)
        start, where = key // n, key % n
        linked[start, where] = seen[start, where] = True
        steps = graph[where]
        a, b = np.nonzero(steps >= 0)
        key = np.unique(start[a] * n + steps[a, b])
        start, where = key // n, key % n
        new = ~seen[start, where]
        start, where = start[new], where[new]
        seen[start, where] = True
        near_enough = np.zeros(len(start), bool)
        for i in range(0, len(start), 200_000):
            part = slice(i, i + 200_000)
            near_enough[part] = np.einsum("ij,ij->i", x[queries[start[part]]], x[where[part]]) >= least
        start, where = start[near_enough], where[near_enough]
    return linked


def similar_vectors(
    vectors: DataFrame, least: float = 0.95, shard: int = 1_500, overlap: int = 2, degree: int = 16, sample: int = 20_000, beam: int = 8,
    most_centres: int = 4_096,
) -> DataFrame:
    """Links between the rows of ``vectors`` (vec_id, embedding) with a cosine of ``least`` or more.

    Returns vec_id, n_links, component_id (the smallest ``vec_id`` reachable)
    and kept (whether that is the row itself).  Vectors that are null or zero,
    hold null or non-finite components or lack the usual number of components
    link with nothing.  ``vec_id`` is expected to be unique.  Centres are fitted
    on ``sample`` vectors; all are in the graph, in ``overlap`` shards each.
    There is one centre for every ``shard`` vectors, ``most_centres`` at most.
    Shards above twice ``shard`` vectors are cut up, and their pieces meet in pairs.
    """
    vectors = vectors.select("vec_id", "embedding")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    chosen = hashed_sample(vectors.where(F.size("embedding") > 0), "vec_id", sample).select("embedding").toArrow()
    rows, _ = unit_vectors(chosen["embedding"].combine_chunks()) if len(chosen) else ([], None)
    sizes = [len(r) for r in rows]
    size = max(set(sizes), key=sizes.count) if sizes else 0
    middle = np.zeros((1, max(1, size)))
    if size:
        known, _ = unit_vectors(chosen["embedding"].combine_chunks(), size)
        middle = centres(known, min(most_centres, vectors.count() // shard + 1))
    joined = joined_centres(middle, least)
    middle = middle[np.argsort(joined, kind="stable")]
    starts = np.searchsorted(np.sort(joined), np.arange(joined.max() + 1))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, places = unit_vectors(batch.column("embedding"), size or -1)
            data = [None] * len(batch)
            for i, row in zip(places, x):
                data[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(data, pa.binary())], names=["vec_id", "x"])

    units = vectors.mapInArrow(normalise, f"vec_id {kind}, x binary")
    distinct = units.where("x IS NOT NULL").groupBy("x").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in batch.column("x")])
                near = np.argsort(-np.maximum.reduceat(x @ middle.T, starts, axis=1), axis=1, kind="stable")[:, :overlap].astype(np.int32)
                owner = np.repeat(np.arange(len(x)), near.shape[1])
                home = np.tile(np.arange(near.shape[1]) == 0, len(x))
                ids, copies, data = (batch.column(c).take(pa.array(owner)) for c in ("vec_id", "copies", "x"))
                every = pa.array([row.tobytes() for row in near], pa.binary()).take(pa.array(owner))
                columns = [ids, copies, pa.array(near.ravel()), every, pa.array(home), data]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "copies", "shard", "shards", "home", "x"])

    placed = staged(distinct.mapInArrow(assign, f"vec_id {kind}, copies long, shard int, shards binary, home boolean, x binary"), "vector-shards")
    pieces = placed.groupBy("shard").agg(F.ceil(F.count("*") / (2 * shard)).cast("int").alias("n"))
    placed = placed.join(F.broadcast(pieces), "shard").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("n")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).drop("n")
    placed = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other")
    keys = ["shard", "low", "high"]

    def table(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(list(batches)).combine_chunks()
        return rows, np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in rows["x"]])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, x = table(batches)
        ids = rows["vec_id"].combine_chunks()
        near = pruned_neighbours(x, degree, 3 * degree, 1.2)
        lists = pa.array([ids.take(pa.array(r[r >= 0])).to_pylist() for r in near], pa.list_(ids.type))
        yield pa.RecordBatch.from_arrays([ids, lists], names=["vec_id", "near"])

    graph = placed.groupBy(*keys).applyInArrow(build, f"vec_id {kind}, near array<{kind}>")
    graph = graph.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, x = table(batches)
        ids, lists = rows["vec_id"].to_pylist(), rows["near"].to_pylist()
        place = {v: i for i, v in enumerate(ids)}
        known = [[place[v] for v in near or () if v in place] for near in lists]
        near = np.full((len(ids), max(1, *map(len, known))), -1)
        for i, found in enumerate(known):
            near[i, : len(found)] = found
        own, here = rows["own"].to_numpy(), rows["shard"][0].as_py()
        queries = np.arange(len(ids))
        linked = np.concatenate([range_search(x, near, queries[i : i + 500], least, beam) for i in range(0, len(ids), 500)])
        linked |= linked.T
        np.fill_diagonal(linked, False)
        if own.min() != own.max():  # links within a piece are found where it meets itself
            linked &= own[:, None] != own[None, :]
        label = np.argsort(np.argsort(ids))
        while True:
            lower = np.array([min(l, label[row].min(initial=l)) for l, row in zip(label, linked)])
            if (lower == label).all():
                break
            label = lower
        ordered = sorted(ids)
        copies = rows["copies"].to_numpy()
        shards = np.stack([np.frombuffer(v.as_buffer(), np.int32) for v in rows["shards"]])
        for earlier in np.unique(shards[shards < here]):  # links that count in another shard
            there = (shards == earlier).any(1)
            linked[np.ix_(there, there)] = False
        counts = np.array([copies[row].sum() for row in linked])
        yield pa.RecordBatch.from_arrays(
            [rows["vec_id"].combine_chunks(), pa.array(counts.astype(np.int64)), pa.array([ordered[i] for i in label], rows["vec_id"].type)],
            names=["vec_id", "n_links", "first"],
        )

    found = placed.join(graph, "vec_id", "left").groupBy(*keys).applyInArrow(search, f"vec_id {kind}, n_links long, first {kind}")
    found = staged(found, "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    # Every copy has the links of the one in the graph, and those to the other copies.
    digest = F.unhex(F.md5("x")).alias("digest")
    first = placed.where("home AND own = low AND own = high").select("vec_id", "copies", digest).join(counts, "vec_id")
    first = first.join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    first = first.select("digest", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    out = units.select("vec_id", digest).join(first, "digest", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def audit_recall(vectors: DataFrame, found: DataFrame, least: float = 0.95, queries: int = 500) -> float:
    """The share of all links of ``queries`` vectors that ``found`` (from ``similar_vectors``) has; 1 without links.

    The queries, taken in hash order, are compared with every vector.
    """
    asked = hashed_sample(vectors.select("vec_id", "embedding").where(F.size("embedding") > 0), "vec_id", queries).toArrow()
    sizes = [len(v) for v in asked["embedding"].to_pylist()]
    if not sizes:
        return 1.0
    size = max(set(sizes), key=sizes.count)
    x, places = unit_vectors(asked["embedding"].combine_chunks(), size)
    ids = [asked["vec_id"][int(i)].as_py() for i in places]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            others, _ = unit_vectors(batch.column("embedding"), size)
            if len(others):
                total += (x @ others.T >= least).sum(1)
        yield pa.RecordBatch.from_pydict({"query": pa.array(range(len(ids)), pa.int32()), "n": total})

    true = vectors.select("embedding").mapInArrow(compare, "query int, n long").groupBy("query").agg(F.sum("n").alias("n")).collect()
    wanted = {ids[r["query"]]: r["n"] - 1 for r in true}
    got = {r["vec_id"]: r["n_links"] for r in found.where(F.col("vec_id").isin(ids)).select("vec_id", "n_links").collect()}
    total = sum(wanted.values())
    return sum(min(got[i], n) for i, n in wanted.items()) / total if total else 1.0


def audited_similar_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.9, overlap: int = 2, most_overlap: int = 16, **options) -> DataFrame:
    """``similar_vectors``, searched again with twice the ``overlap`` while an audit finds less than ``recall`` of the links.

    A warning tells if ``most_overlap`` shards for each vector are still too few.
    """
    while True:
        found = staged(similar_vectors(vectors, least, overlap=overlap, **options), "similar-vectors")
        share = audit_recall(vectors, found, least)
        if share < recall and overlap >= most_overlap:
            warnings.warn(f"only {share:.2f} of the links were found with {overlap} shards for each vector", stacklevel=2)
        if share >= recall or overlap >= most_overlap:
            return found
        overlap *= 2
