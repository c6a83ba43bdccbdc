"""Exact duplicates: which copy of each text stays.

Texts are compared by the SHA-256 digest of their text without white space.
One text may have a large share of all rows, so frequent digests are handled
apart: Misra-Gries summaries of each partition find every digest that can have
more than one row in ``capacity``, exact totals and the winners of those few
are taken with map-side aggregation and broadcast back, and only the other
digests are shuffled by key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesops.llm.staging import staged

WHITE_SPACE = "\t\n\x0b\x0c\r "


def misra_gries(values: Iterator[list], counters: int) -> dict:
    """Counts that are at most ``n / (counters + 1)`` too low for ``n`` values; absent values count 0."""
    kept: Counter = Counter()
    for block in values:
        kept.update(block)
        if len(kept) > counters:
            cut = sorted(kept.values(), reverse=True)[counters]
            kept = Counter({k: n - cut for k, n in kept.items() if n > cut})
    return kept


def frequent_values(df: DataFrame, column: str, capacity: int = 1_000) -> DataFrame:
    """All values of ``column`` with more than one row in ``capacity``, and at most 1.5 * ``capacity`` values.

    Summaries with four times as many counters miss a quarter of that count at
    most, so the sum of a frequent value's counts passes three quarters of it.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0

        def blocks():
            nonlocal total
            for batch in batches:
                total += len(batch)
                yield batch.column(0).to_pylist()

        found = misra_gries(blocks(), 4 * capacity)
        yield pa.RecordBatch.from_pydict(
            {"value": [None, *found], "n": [total, *found.values()]}, pa.schema([("value", pa.binary()), ("n", pa.int64())])
        )

    counts = df.select(column).mapInArrow(summarise, "value binary, n long").groupBy("value").agg(F.sum("n").alias("n"))
    counts = staged(counts, "frequent-values")
    total = counts.where("value IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = max(2.0, 0.75 * total / capacity)
    return counts.where(F.col("value").isNotNull() & (F.col("n") >= least)).select(F.col("value").alias(column))


def mark_exact_duplicates(docs: DataFrame, capacity: int = 1_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without white space
    (``[\\x20\\x09-\\x0D]``); a null text counts as empty.  Of equal texts the
    longest original stays, then the smallest ``doc_id``.  If ``doc_id`` itself
    repeats within a group, one of those rows stays as well as its equals.
    """
    text = F.coalesce("text", F.lit(""))
    keys = staged(
        docs.select(
            "doc_id",
            F.length(text).alias("_length"),
            F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("_digest"),
        ),
        "text-digests",
    )
    # Nulls sort first, so a null id wins its ties.
    best = F.struct((-F.col("_length")).alias("l"), F.col("doc_id").alias("keep_id"))
    hot = F.broadcast(frequent_values(keys, "_digest", capacity))
    winners = keys.join(hot, "_digest", "left_semi").groupBy("_digest").agg(F.min(best).alias("_best"), F.count("*").alias("group_size"))
    winners = F.broadcast(staged(winners, "frequent-winners"))
    frequent = keys.join(winners, "_digest")
    same = Window.partitionBy("_digest")
    others = keys.join(F.broadcast(winners.select("_digest")), "_digest", "left_anti")
    others = others.select("*", F.min(best).over(same).alias("_best"), F.count("*").over(same).alias("group_size"))
    return frequent.unionByName(others).select(
        "doc_id",
        F.col("_best.keep_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("_best.keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, capacity: int = 1_000) -> DataFrame:
    """The rows of ``docs`` whose text no other row repeats, and the row that stays of each group."""
    marks = mark_exact_duplicates(docs, capacity).where("NOT kept").select("doc_id")
    return docs.join(marks, "doc_id", "left_anti")
