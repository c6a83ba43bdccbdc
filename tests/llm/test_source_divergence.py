"""Differences between sources, held against a plain count of terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from salesops.llm.queries import source_term_divergence
from salesops.llm.source_divergence import source_divergence


def plain(docs: list[tuple], least: int = 10, top: int = 10) -> set[tuple]:
    """Every expected row of docs (text, lang, source)."""
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in c.items() if n >= least] for lang, c in found.items()}

    def shares(lang, count):
        total = sum(count[t] for t in kept[lang]) + 2 * len(kept[lang])
        return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept[lang]}

    differ = lambda p, q: (p - q) ** 2 // (p + q)
    rows = set()
    p = {g: shares(g[0], c) for g, c in counts.items()}
    for lang, source in counts:
        whole = Counter()
        for g, c in counts.items():
            if g[0] == lang:
                whole.update(c)
        q, own = shares(lang, whole), p[lang, source]
        pair = [(-sum(differ(own[t], p[g][t]) for t in own), g[1].encode()) for g in counts if g[0] == lang and g[1] != source]
        term = [(-differ(own[t], q[t]), t.encode()) for t in own if counts[lang, source][t] and own[t] > q[t]]
        for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
            rows |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return rows


def invented(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["Ant", "bee", "CAT", "été", "Été", "日本", "x", "don't", "a1b", "naïve", "Straße", *(f"w{chr(97 + i)}" for i in range(20))]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(n)]
    texts[:6] = ["", None, "12 34 --", " ", "one " * 5_000, "lonely"]
    return [(t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None])) for t in texts] + [(None, "xx", "empty"), ("!", "xx", None)]


@pytest.mark.parametrize("bits", [64, 4, 1])
def test_rows_agree_with_a_plain_count(spark, bits):
    docs = invented(2, 300)
    table = spark.createDataFrame([(*d, 5, "made up") for d in docs], "text string, lang string, source string, n int, term string").repartition(7)
    rows = [tuple(r) for r in source_divergence(table, bits=bits).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain(docs)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_whole_tables(spark, test_data_dir, sample):
    docs = pq.read_table(f"{test_data_dir}/{sample}/documents.parquet", columns=["text", "lang", "source"]).to_pylist()
    rows = [tuple(r) for r in source_term_divergence(spark, f"{test_data_dir}/{sample}").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain([tuple(d.values()) for d in docs])


def test_no_documents(spark, no_docs):
    assert source_divergence(no_docs).collect() == []
