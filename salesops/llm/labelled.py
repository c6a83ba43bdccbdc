"""Labelled documents that classifiers learn from."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesops.llm.staging import staged


def fold(doc_id: Column | str) -> Column:
    """0 to 4: the fifth of all documents that a document belongs to."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, held_out: int = 0) -> DataFrame:
    """At most ``rows`` documents with their label as ``_label`` (0 or 1), none of the fold ``held_out``.

    The labels with the smallest hash of their ``doc_id`` are taken, so the
    sample is bounded before it meets the documents and reruns agree.
    """
    known = labels.where(F.col(label).isin(0, 1) & (fold("doc_id") != held_out))
    known = known.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = known.orderBy(F.xxhash64("_id"), "_label").limit(rows)
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id")
    return staged(sample, f"labelled-{label}")


def without_copies(sketches: list[list[int]]) -> np.ndarray:
    """Positions of the items that share no sketch value with one before them, in the order of their sketches.

    Near copies of one text would otherwise make its words look meaningful.
    """
    seen, kept = set(), []
    for i in sorted(range(len(sketches)), key=sketches.__getitem__):
        keys = set(enumerate(sketches[i]))
        if not keys & seen:
            kept.append(i)
        seen |= keys
    return np.array(kept, int)


def sketch(words: list[str], functions: int = 4) -> list[int]:
    """Min-hashes of the three-word passages of a text."""
    passages = {" ".join(p) for p in zip(words, words[1:], words[2:])} or {" ".join(words)}
    hashes = np.array([zlib.crc32(p.encode("utf-8", "replace")) for p in passages], np.uint64)
    return [int(((hashes * np.uint64(0x9E3779B97F4A7C15 + 2 * i * 10**15)) >> np.uint64(1)).min()) for i in range(functions)]
