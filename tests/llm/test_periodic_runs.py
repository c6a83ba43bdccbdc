"""Periodic runs, held against a plain search over small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salesops.llm.periodic_runs import CommonLengths, collapse_runs, periodic_runs


def plain_runs(words) -> list[tuple[int, int, int]]:
    """Every run (start, length, period), by trying all periods at all places."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repeating(seed: int) -> list[int]:
    """Invented words, among them repeated passages, nested and side by side."""
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randrange(6)):
        part = [rng.randrange(rng.choice([2, 9])) for _ in range(rng.randrange(1, 12))]
        part = part * rng.randrange(1, 9)
        if rng.random() < 0.3:
            part = (part[: rng.randrange(len(part)) + 1] + [rng.randrange(3)]) * rng.randrange(1, 7)
        words += part[: rng.randrange(len(part)) + 1] if rng.random() < 0.5 else part
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_agree_with_trying_every_period(seed):
    texts = [repeating(1_000 * seed + i) for i in range(120)]
    text, *columns = periodic_runs([np.array(t, np.int64) for t in texts])
    got = [[] for _ in texts]
    for d, row in zip(text.tolist(), zip(*(c.tolist() for c in columns))):
        got[d].append(row)
    assert got == [plain_runs(t) for t in texts]


def test_common_lengths_agree_with_counting():
    rng = random.Random(1)
    words = np.array([*([rng.randrange(3) for _ in range(40)] * 6), *[rng.randrange(2) for _ in range(200)], -1])
    lengths = CommonLengths(words, len(words))
    pairs = np.array([sorted(rng.sample(range(len(words) - 1), 2)) for _ in range(3_000)])
    for (a, b), n in zip(pairs.tolist(), lengths(pairs[:, 0], pairs[:, 1]).tolist()):
        expected = 0
        while b + expected < len(words) - 1 and words[a + expected] == words[b + expected]:
            expected += 1
        assert n == expected


def test_texts_collapse_to_one_period(spark):
    texts = {
        1: "a b " * 5 + "c", 2: None, 3: "", 4: " \t\n", 5: "x x x x x", 6: "x\u00a0x " * 7, 7: "x x x\tx x  x end",
        8: "A a A a A a", 9: " ".join(map(str, range(3_000))), 10: "ja ja ja ja ja ja " * 4_000, None: "é é é é é é é",
    }
    docs = spark.createDataFrame([(i, t, "made up", 1) for i, t in texts.items()] * 2, "doc_id long, text string, runs string, start int")
    rows = collapse_runs(docs).collect()
    assert len(rows) == 2 * len(texts)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert got[1] == ([(0, 10, 2)], "a b c") and got[2] == got[3] == got[4] == ([], "")
    assert got[5] == ([], "x x x x x") and got[6] == ([(0, 7, 1)], "x\u00a0x") and got[7] == ([(0, 6, 1)], "x end")
    assert got[8] == ([], "A a A a A a") and got[9] == ([], texts[9]) and got[10] == ([(0, 24_000, 1)], "ja")
    assert got[None] == ([(0, 7, 1)], "é")


def test_no_texts(spark, no_docs):
    assert collapse_runs(no_docs).collect() == []
