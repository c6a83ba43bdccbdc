"""License notices, with made-up typing errors, held against plain searches."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq
import pytest

from made_up_text import prose
from salesops.llm.license_notices import NOTICES, PHRASES, NoticeSearch, find_notices, seeds
from salesops.llm.queries import license_labels


def edited(text: str, edits: int, rng: random.Random) -> str:
    """``text`` with so many characters changed, added or left out."""
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(1, len(text) - 1)
        kind = rng.randrange(3)
        text[at : at + (kind != 1)] = [] if kind == 0 else rng.choice(string.ascii_lowercase)
    return "".join(text)


def distance(a: str, b: str) -> int:
    """Edits between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("notice", sorted(NOTICES))
def test_notices_are_found_with_as_many_edits_as_allowed(notice):
    rng, search = random.Random(notice), NoticeSearch(NOTICES)
    most = len(notice) // 12
    assert "".join(s for _, s in seeds(notice, most)) == notice
    for edits in range(most + 1):
        text = " ".join(prose(edits, 30)), edited(notice, edits, rng), "é日本 " + " ".join(prose(edits + 50, 9))
        joined = " ".join(text)
        found = [f for f in search(joined.encode()) if f[0] == NOTICES[notice]]
        assert found
        for _, start, end, errors, score in found:
            span = joined.encode()[start:end].decode()
            assert errors <= most and 0 < score <= 1
            assert errors >= min(distance(span, n) for n, label in NOTICES.items() if label == NOTICES[notice])


def test_other_texts_have_no_notice():
    search = NoticeSearch(NOTICES)
    for seed in range(30):
        assert search(" ".join(prose(seed, 400)).encode()) == []
    assert search(b"a driving license and a public library under the bridge") == []


def plain(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_phrases_of_whole_tables(spark, test_data_dir, sample):
    docs = pq.read_table(f"{test_data_dir}/{sample}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    rows = {r.doc_id: r for r in license_labels(spark, f"{test_data_dir}/{sample}").collect()}
    assert len(rows) == len(docs)
    for d in docs:
        r = rows[d["doc_id"]]
        assert tuple(r)[1:6] == plain(d["text"])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score == 0) == (r.labels == "")


def test_odd_rows(spark):
    texts = ["MIT License", "mit-license, MIT license", "permit license", "mit licenses", "mit license", "General\nPublic; LICENSE 3", None, "", "  ",
             "Relesed under the M1T license.", "word " * 200_000 + "apache license", "mit license mit license"]
    docs = spark.createDataFrame([(None if i % 5 == 4 else i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, n_words int")
    got = find_notices(docs).collect()
    expected = [(None if i % 5 == 4 else i, *plain(t)[:2]) for i, t in enumerate(texts)]
    key = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, r.n_words, len(r.phrases)) for r in got), key=key) == sorted(expected * 2, key=key)
    assert [n.label for r in got for n in r.notices] == ["mit", "mit"]


def test_no_documents(spark, no_docs):
    assert find_notices(no_docs).collect() == []
