"""Token files, packing and source mixing: exact round trips and bounds."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from salesops.llm import mixing, packing, token_files, token_ids


@pytest.fixture(scope="module")
def expected_ids(corpus, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    return {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in corpus}


def test_token_files_round_trip(docs, tokenizer, expected_ids):
    files = token_files.write_token_files(docs, tokenizer, samples=80)
    start = 0
    for r in sorted(token_files.read_token_files(files).collect()):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens, ids) == (start, len(ids), expected_ids[r.doc_id])
        start += len(ids)
    assert start == sum(map(len, expected_ids.values()))
    first = min(files.manifest.collect())
    assert token_files.read_document(first.file, 2, files.dictionary).tolist() == expected_ids[2]
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.read_document(first.file, 0, files.dictionary + b"x")


def test_ids_stay_the_same_while_pieces_are_forgotten(corpus, tokenizer, expected_ids):
    encoder = token_ids.TextEncoder(tokenizer, cached=40)
    for i, text, *_ in [*corpus, *corpus]:
        assert [*np.frombuffer(encoder.encode([text or ""])[0], "<u4").tolist(), 0] == expected_ids[i]


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    """Made-up texts of parts whose borders are easily taken for others."""
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u3000", "\x1c", "\x85", "a", "Bc", "é", "'", "'s", "''", "’", "1", "²", ".", "--", "«", "日本", "😀", "<|endoftext|>"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)]
    plain = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in token_ids.TextEncoder(tokenizer).encode(texts)] == [x.ids for x in plain]


def test_words_are_encoded_once_whatever_follows_them(tokenizer, monkeypatch):
    encoder, encoded = token_ids.TextEncoder(tokenizer), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: encoded.extend(texts) or whole(texts))
    encoder.encode(["the word word, word. (word) word\nword;\n\nword: word! word? word's word-word"])
    assert "".join(encoded).count(" word") == 1 and "".join(encoded).count("word") == 2


def test_packed_sequences_hold_every_id(docs, tokenizer, expected_ids):
    packed = packing.pack(packing.token_pieces(docs, tokenizer, 256), 256)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append((r.start, r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in expected_ids.items():
        assert sum((p[2] for p in sorted(pieces[doc_id])), []) == ids
        assert all(len(p[2]) == 256 for p in sorted(pieces[doc_id])[1:])
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(map(len, expected_ids.values()))
    assert len(places) <= 1.05 * total / 256 + 1
    assert sum(len(r.ids) // 4 for r in packing.packed_sequences(packed).collect()) == total


def test_pipeline_ends_with_the_ids_of_its_sequences(spark, docs, expected_ids):
    mixed = corpus_pipeline.mix_sources(spark, docs, "").persist()
    packed = corpus_pipeline.pack_sequences(spark, mixed, "")
    total = sum(len(expected_ids[r.doc_id]) for r in mixed.select("doc_id").collect())
    sequences = packing.packed_sequences(packed).collect()
    assert sum(len(r.ids) // 4 for r in sequences) == total and max(len(r.ids) // 4 for r in sequences) <= 2_048


def test_sequences_follow_the_training(spark):
    rows = [(i, 0, 1 + i * 7 % 16, i / 8_000) for i in range(8_000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, moment double")
    places = defaultdict(list)
    for r in packing.pack(pieces, 16, moment="moment").collect():
        places[r.sequence_id].append((r.offset, r.length, r.moment))
    assert sum(map(len, places.values())) == 8_000 and sorted(places) == list(range(len(places)))
    total = sum(r[2] for r in rows)
    steps = total // 1_600
    for number, parts in places.items():
        ends = np.cumsum([n for _, n, _ in sorted(parts)])
        assert [o for o, *_ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 16
        assert all(abs(m - number / len(places)) <= 1.1 / steps for *_, m in parts)
    assert len(places) <= 1.05 * total / 16


def test_plan_places_each_rank_once():
    counts = {7: 50, 5: 3, 4: 11, 3: 20, 1: 200, 10: 2}
    seen, used = defaultdict(list), defaultdict(set)
    for length, low, high, first, offset in packing.best_fit_plan(counts, 10):
        for k in range(high - low + 1):
            seen[length].append(low + k)
            cells = set(range(offset, offset + length))
            assert not cells & used[first + k] and max(cells) < 10
            used[first + k] |= cells
    assert {n: sorted(r) for n, r in seen.items()} == {n: list(range(c)) for n, c in counts.items()}
    assert len(used) == -(-sum(n * c for n, c in counts.items()) // 10)


def test_mix_reaches_its_targets(docs, corpus):
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    sizes = {i: len((t or "").encode().split()) for i, t, *_ in corpus}
    assert {i: r["size"] for i, r in plan.items()} == sizes
    taken, source = defaultdict(int), defaultdict(list)
    for i, _, _, name, _ in corpus:
        taken[name] += plan[i].copies * sizes[i]
        source[name].append(i)
        assert plan[i].copies == len(plan[i].moments) <= 3 and all(0 <= m <= 1 for m in plan[i].moments)
    targets = {name: plan[ids[0]].target for name, ids in source.items()}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for name, ids in source.items():
        assert targets[name] <= 3 * sum(sizes[i] for i in ids) + 1e-6
        assert abs(taken[name] - targets[name]) < max(sizes[i] for i in ids)
    again = {r.doc_id: r for r in mixing.plan_mix(docs.repartition(3)).collect()}
    assert again == plan
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in plan.values())


def test_empty_tables(no_docs, tokenizer):
    assert token_files.read_token_files(token_files.write_token_files(no_docs, tokenizer)).count() == 0
    assert packing.pack(packing.token_pieces(no_docs, tokenizer)).count() == 0
    assert mixing.plan_mix(no_docs).count() == 0


def test_one_long_document_leaves_its_source_near_the_target(spark):
    """Made-up texts: one of 10,000 words among a thousand short ones."""
    docs = [(0, "long " * 10_000, "a")] + [(i, "short text of ten words in all for this test", "a") for i in range(1, 1_001)] + [(i, "b " * 30, "b") for i in range(1_001, 2_001)]
    plan = mixing.plan_mix(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    for size in {r.source_size for r in plan}:
        rows = [r for r in plan if r.source_size == size]
        taken = sum(r.size * r.copies for r in rows)
        assert abs(taken - rows[0].target) <= 0.01 * rows[0].target
        assert all(r.copies <= 3 and len(r.moments) == r.copies for r in rows)


def test_columns_named_like_new_ones(spark, no_docs):
    rows = [(i, 0, 1 + i % 7, i / 50, 5, 6, 7) for i in range(50)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, moment double, offset int, base int, stride int")
    for moment in (None, "moment"):
        packed = packing.pack(pieces, 16, moment=moment)
        assert packed.columns == ["doc_id", "piece", "length", "moment", "base", "stride", "sequence_id", "offset"] and packed.count() == 50
    docs = spark.createDataFrame([(1, "a b", "x", 9)], "doc_id long, text string, source string, moment int")
    assert all(0 <= r.moment <= 1 for r in mixing.mixed_documents(docs).collect())
    assert mixing.mixed_documents(no_docs).collect() == []
