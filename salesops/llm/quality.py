"""Text quality from a factorisation machine.

A document is a sparse vector: its hashed distinct words, statistics of its
structure (letters, symbols, repetition, lines) and its metadata, each in steps.
Besides a weight for every feature the model has a short vector, and the
product of two features' vectors is the weight of their pair.  All pairs
together cost linear time: half the square of the sum less the sum of squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesops.llm.labelled import labelled_sample, sketch, without_copies

WORD_BUCKETS = 1 << 14
_STEPS = 20
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_BLANKS = b" \t\n\r\x0b\x0c"
STATISTICS = ("upper", "symbols", "digits", "distinct", "repeated", "word_length", "line_length", "same_lines", "length", "declared_length")
FEATURES = WORD_BUCKETS + _STEPS * len(STATISTICS)


def statistics(data: bytes, words: list[bytes], distinct: int, n_chars: int | None) -> list[float]:
    """Each of ``STATISTICS`` from 0 to 1."""
    size, n = max(1, len(data)), max(1, len(words))
    letters = size - len(data.translate(None, _LETTERS))
    blanks = size - len(data.translate(None, _BLANKS))
    digits = size - len(data.translate(None, b"0123456789"))
    lines = data.split(b"\n")
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return [
        (size - len(data.translate(None, _UPPER))) / max(1, letters),
        max(0, size - letters - blanks - digits) / size,
        digits / size,
        distinct / n,
        repeated / n,
        min(1.0, size / n / 20),
        min(1.0, np.log1p(n / len(lines)) / 8),
        1 - len(set(lines)) / len(lines),
        min(1.0, np.log1p(size) / 16),
        0.0 if n_chars is None else min(1.0, np.log1p(max(0, n_chars)) / 16),
    ]


def features(text: str, n_chars: int | None) -> np.ndarray:
    """The features a document has: one for each distinct hashed word, then one for each statistic."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    distinct = set(words)
    hashed = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % WORD_BUCKETS
    steps = np.minimum(_STEPS - 1, (np.array(statistics(data, words, len(distinct), n_chars)) * _STEPS).astype(np.int64))
    return np.concatenate([hashed, WORD_BUCKETS + _STEPS * np.arange(len(steps)) + steps])


@dataclass
class FactorisationMachine:
    """Scores sets of features; words share a weight of one, as each statistic has alone."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    @staticmethod
    def _values(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.concatenate(rows)
        starts = np.cumsum([0, *map(len, rows[:-1])])
        words = np.repeat([max(1, len(r) - len(STATISTICS)) for r in rows], [len(r) for r in rows])
        return ids, starts, np.where(ids < WORD_BUCKETS, 1 / words**0.5, 1.0).astype(np.float32)

    def raw(self, rows: list[np.ndarray]) -> np.ndarray:
        """Log odds of each row."""
        ids, starts, x = self._values(rows)
        return self._raw(ids, starts, x)[0]

    def _raw(self, ids, starts, x):
        vectors = self.factors[ids] * x[:, None]
        sums = np.add.reduceat(vectors, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(vectors**2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.linear[ids] * x, starts) + pairs, vectors, sums

    @classmethod
    def fit(cls, rows: list[np.ndarray], y: np.ndarray, rank: int = 6, epochs: int = 12, rate: float = 0.05, decay: float = 1e-5):
        """Logistic loss, minimised by AdaGrad over small batches in a fixed random order."""
        random = np.random.default_rng(7)
        model = cls(0.0, np.zeros(FEATURES, np.float32), random.normal(0, 0.02, (FEATURES, rank)).astype(np.float32))
        if not len(rows) or y.min() == y.max():
            model.bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))) if len(y) else 0.0
            model.factors[:] = 0
            return model
        model.bias = float(np.log(y.mean() / (1 - y.mean())))
        past_linear, past_factors = np.full(FEATURES, 1e-3, np.float32), np.full((FEATURES, rank), 1e-3, np.float32)
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for i in range(0, len(rows), 64):
                chosen = order[i : i + 64]
                ids, starts, x = cls._values([rows[k] for k in chosen])
                raw, vectors, sums = model._raw(ids, starts, x)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[chosen]) / len(chosen)
                lengths = np.diff(np.append(starts, len(ids)))
                each = np.repeat(error, lengths).astype(np.float32) * x
                touched, where = np.unique(ids, return_inverse=True)
                linear = np.bincount(where, each, len(touched)) + decay * model.linear[touched]
                slope = each[:, None] * (np.repeat(sums, lengths, axis=0) - vectors)
                factors = np.column_stack([np.bincount(where, s, len(touched)) for s in slope.T]) + decay * model.factors[touched]
                past_linear[touched] += linear**2
                past_factors[touched] += factors**2
                model.linear[touched] -= rate * linear / past_linear[touched] ** 0.5
                model.factors[touched] -= rate * factors / past_factors[touched] ** 0.5
                model.bias -= rate * float(error.sum())
        return model


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 8_000) -> DataFrame:
    """``docs`` (doc_id, text, n_chars) with quality: the probability, from 0 to 1, that a text is good.

    Learns from at most ``rows`` labelled documents, none of them held out.
    Text and ``n_chars`` are the only inputs; a null text counts as empty, and
    a null ``n_chars`` as 0.  Without labelled rows every document gets a half.
    """
    inputs = docs.select("doc_id", "text", docs["n_chars"].cast("long").alias("n_chars"))

    def read(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [features(t or "", n) for t, n in zip(batch.column("text").to_pylist(), batch.column("n_chars").to_pylist())]

    def learnable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {
                    "label": batch.column("_label"),
                    "sketch": [sketch((t or "").split()) for t in batch.column("text").to_pylist()],
                    "features": pa.array(read(batch), pa.list_(pa.int64())),
                }
            )

    sample = labelled_sample(inputs, labels, label, rows)
    seen = sample.mapInArrow(learnable, "label int, sketch array<long>, features array<long>").toArrow()
    own = without_copies(seen["sketch"].to_pylist())
    examples = [seen["features"][i].values.to_numpy() for i in own.tolist()]
    model = FactorisationMachine.fit(examples, seen["label"].to_numpy()[own].astype(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                scores = 1 / (1 + np.exp(-np.clip(model.raw(read(batch)), -30, 30).astype(np.float64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "quality"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return inputs.mapInArrow(score, f"doc_id {kind}, quality double")
