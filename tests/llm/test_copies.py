"""Exact and near duplicates, and similar vectors, against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import corpus_pipeline
import numpy as np
from made_up_text import prose
from pyspark.sql import functions as F

from salesops.llm import exact_duplicates, near_duplicates, similar_vectors
from salesops.llm.components import connected_components


def _components(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return label


def test_exact_duplicates(docs, corpus):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    for capacity in (3, 1_000):  # with and without frequent texts
        got = exact_duplicates.mark_exact_duplicates(docs, capacity).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected and len(got) == len(corpus)
    assert exact_duplicates.drop_exact_duplicates(docs).count() == len(groups)


def test_frequent_values_have_a_bound_and_miss_none(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).cast("string").cast("binary").alias("v"))
    found = {bytes(r["v"]) for r in exact_duplicates.frequent_values(rows.repartition(7), "v", 20).collect()}
    assert b"-1" in found and len(found) <= 30


def test_common_shingles_are_counted_over_all_documents(spark):
    rows = [(i, f"a{i} b{i} c{i} d{i}") for i in range(9_000)] + [(9_000 + i, "one two three") for i in range(12)] + [(9_999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = near_duplicates.shingle_counts(docs, 3)
    slot = near_duplicates._slots(near_duplicates.shingles("one two three", near_duplicates.WordHashes()))
    assert counts.sum() == 18_012 and counts[slot][0] >= 12
    assert np.flatnonzero(near_duplicates.common_slots(docs, 3)).tolist() == slot.tolist()


def test_near_duplicates(docs, corpus):
    sets = []
    for _, text, *_ in corpus:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    linked = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])
    ]
    label = _components(len(sets), linked)
    for block in (512, 8):  # families in one block and in several
        got = near_duplicates.near_duplicate_groups(docs, block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(label))


def test_near_duplicates_of_another_width_and_similarity(spark):
    base = prose(77, 300)
    texts = [base, base + prose(78, 45), [f"new{i}" if i % 60 == 30 else w for i, w in enumerate(base)], base[:150] + prose(79, 150), base[:4], base[:4]]
    sets = [{tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    linked = [(i, j) for i in range(6) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    label = _components(6, linked)
    assert label == [0, 0, 0, 3, 4, 4]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs, width=5, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 3, 4]


def test_sets_of_lower_similarity_share_a_signature():
    rng = np.random.default_rng(4)
    for size in range(5, 400, 3):
        a = rng.integers(0, 2**63, size).astype(np.uint64)
        shorter = a[size // 5 :]  # 0.8 of the set
        both = size // 9  # as many on either side
        other = np.append(a[both:], rng.integers(0, 2**63, both).astype(np.uint64))
        for b in (shorter, other):
            x, y = near_duplicates.signatures([np.unique(a), np.unique(b)], 80)
            assert len(b) == size and both == 0 or set(x.tolist()) & set(y.tolist()), size


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in (9, 10, 19, 20, 57, 200, 1_500):
        for _ in range(20):
            a = rng.integers(0, 2**63, size).astype(np.uint64)
            drop = (size - 1) // 10 if size > 10 else 0
            b = np.append(a[drop:], rng.integers(0, 2**63, 0 if drop else 1).astype(np.uint64))
            if 100 * (size - drop) >= 90 * (size + (0 if drop else 1)):
                x, y = near_duplicates.signatures([np.unique(a), np.unique(b)])
                assert set(x.tolist()) & set(y.tolist()), (size, drop)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 16))
    x[100:180] = x[100] + rng.normal(scale=0.02, size=(80, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, []), (405, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(400, dtype=bool)
    label = _components(400, list(zip(*np.nonzero(near))))
    for shard in (1_500, 30):  # one shard, and small ones that are cut up
        found = similar_vectors.similar_vectors(vectors, shard=shard)
        got = {r.vec_id: r for r in found.collect()}
        assert len(got) == 406
        total = sum(got[i].n_links for i in range(400))
        assert 0.9 * near.sum() <= total <= near.sum()
        assert all(got[i].n_links <= near[i].sum() for i in range(400))
        assert np.mean([got[i].component_id == label[i] for i in range(400)]) > 0.98
        assert all(got[i].n_links == 0 and got[i].kept for i in range(400, 406))
        assert similar_vectors.audit_recall(vectors, found) >= 0.9


def test_a_loose_group_over_many_shards_keeps_its_links(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1_600, 16))
    x[:800] = x[0] + rng.normal(scale=0.15, size=(800, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = ((unit @ unit.T >= 0.95) & ~np.eye(1_600, dtype=bool)).sum(1)
    for shard in (150, 50):
        got = {r.vec_id: r.n_links for r in similar_vectors.audited_similar_vectors(vectors, shard=shard).collect()}
        assert all(got[i] <= near[i] for i in range(1_600)) and sum(got.values()) >= 0.9 * near.sum()


def test_identical_vectors_link_with_all_their_copies(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 16))
    x[:, 3] = 0.0
    x[20:80] = x[20]
    x[80:120] = x[20] + rng.normal(scale=0.01, size=16)  # copies of a near neighbour
    x[50:60, 3] = -0.0
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(200, dtype=bool)
    label = _components(200, list(zip(*np.nonzero(near))))
    for shard in (1_500, 30):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors.similar_vectors(vectors, shard=shard).collect()}
        assert got == {i: (near[i].sum(), label[i], label[i] == i) for i in range(200)}


def test_empty_tables(spark, no_docs):
    assert exact_duplicates.mark_exact_duplicates(no_docs).count() == 0
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0
    assert similar_vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_links_that_change_when_read_again(spark):
    """Links whose direction is drawn anew each time still join their ends."""
    links = spark.range(1, 300).select(F.struct(F.lit(0).cast("long").alias("x"), F.col("id").alias("y")).alias("p"), F.rand().alias("r"))
    links = links.select(F.when(F.col("r") < 0.5, F.col("p.x")).otherwise(F.col("p.y")).alias("a"), F.when(F.col("r") < 0.5, F.col("p.y")).otherwise(F.col("p.x")).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 300 and {r.component for r in found} == {0}
