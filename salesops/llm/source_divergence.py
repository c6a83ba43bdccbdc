"""How far the sources of a language differ in the terms they use.

Terms are counted under 64-bit digests, so what is shuffled has a fixed width
however long terms are.  Each task sends the text of a term once; the smallest
and largest text of a digest tell whether two terms share it.  Such digests,
hardly ever any, are counted again by their texts.  Only the terms that are
reported get their text back.

All figures are whole numbers.  A term's share is in billionths, 2 added to each
count.  Two shares p and q differ by (p - q)² / (p + q), rounded down.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesops.llm.staging import staged
from salesops.llm.token_ids import chunks

#: Letters A-Z become lower case; other ASCII characters are blanks between terms.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
_HELD = 3_000_000
_COUNTS = "lang string, source string, digest long, name string, n long, docs long, term string"
TERM = ["lang", "digest", "name"]


class _Counts:
    """Occurrences and documents of terms by language and source, for a bounded number of documents."""

    def __init__(self, bits: int):
        self._bits = bits
        self._number: dict[bytes, int] = defaultdict(count().__next__)
        self._groups: dict[tuple[str, str], int] = defaultdict(count().__next__)
        self._parts: list[np.ndarray] = []

    def _sum(self) -> np.ndarray:
        keys, n, docs = np.concatenate(self._parts, 1) if self._parts else np.zeros((3, 0), np.int64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        sums = [np.add.reduceat(x[order], first) if len(first) else x for x in (n, docs)]
        self._parts = [np.stack([keys[first], *sums])]
        return self._parts[0]

    def add(self, groups: list[tuple[str, str]], texts: list[str]) -> bool:
        """Count some documents; true if it is time to hand the counts on."""
        split = [t.encode("utf-8", "replace").translate(_LETTERS).split() for t in texts]
        sizes = np.array([len(w) for w in split], np.int64)
        codes = np.fromiter((self._number[w] for words in split for w in words), np.int64, int(sizes.sum()))
        once, n = np.unique(np.repeat(np.arange(len(split)), sizes) << 40 | codes, return_counts=True)
        group = np.array([self._groups[g] for g in groups], np.int64)
        self._parts.append(np.stack([group[once >> 40] << 40 | once & (1 << 40) - 1, n, np.ones(len(n), np.int64)]))
        if sum(p.shape[1] for p in self._parts) > 2 * _HELD:
            return self._sum().shape[1] > _HELD or len(self._number) > _HELD
        return len(self._number) > _HELD

    def rows(self, only: frozenset[int] | None) -> Iterator[pa.RecordBatch]:
        """The counts, with the text of each term once; those of the digests ``only``, if given, by their texts."""
        keys, n, docs = self._sum()
        terms = pa.array(list(self._number), pa.binary()).cast(pa.string())
        shift = 64 - self._bits
        digests = np.array([xxhash.xxh64_intdigest(t) >> shift for t in self._number], np.uint64).view(np.int64)
        code, group = keys & (1 << 40) - 1, keys >> 40
        first = np.zeros(len(code), bool)
        first[np.unique(code, return_index=True)[1]] = True
        if only is not None:
            chosen = np.isin(digests[code], np.array(sorted(only), np.int64))
            code, group, n, docs, first = (x[chosen] for x in (code, group, n, docs, first))
        for at in range(0, len(code), 100_000):
            part = slice(at, at + 100_000)
            yield self._batch(group[part], pa.array(digests[code[part]]), terms.take(pa.array(code[part])), n[part], docs[part], first[part], only is not None)
        # Groups are listed even if their documents have no terms.
        if only is None:
            none, zero = np.arange(len(self._groups)), np.zeros(len(self._groups), np.int64)
            yield self._batch(none, pa.nulls(len(none), pa.int64()), pa.nulls(len(none), pa.string()), zero, zero, zero.astype(bool), False)

    def _batch(self, group, digests, terms, n, docs, first, named: bool) -> pa.RecordBatch:
        names = [pa.array([g[i] for g in self._groups], pa.string()).take(pa.array(group)) for i in (0, 1)]
        name = terms if named else pa.array([""] * len(group), pa.string())
        shown = pa.compute.if_else(pa.array(first), terms, pa.scalar(None, pa.string()))
        return pa.RecordBatch.from_arrays([*names, digests, name, pa.array(n), pa.array(docs), shown], names=["lang", "source", "digest", "name", "n", "docs", "term"])


def term_counts(docs: DataFrame, bits: int = 64, only: frozenset[int] | None = None) -> DataFrame:
    """Partial counts of the terms of ``docs`` (text, lang, source), one row at most for each task, group and term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Counts(bits)
        for batch, texts in chunks(batches, "text"):
            groups = [(lang or "", source or "") for lang, source in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())]
            if held.add(groups, texts):
                yield from held.rows(only)
                held = _Counts(bits)
        yield from held.rows(only)

    return docs.select("text", F.col("lang").cast("string"), F.col("source").cast("string")).mapInArrow(counted, _COUNTS)


def share(n: Column, total: Column, kept: Column) -> Column:
    """The share of a term in billionths, for ``n`` occurrences among ``total`` of ``kept`` different terms."""
    whole = lambda x: x.cast("decimal(24,0)")
    scaled = (whole(n) + 2) * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, F.greatest(whole(total + 2 * kept), F.lit(1)))


def difference(p: Column, q: Column) -> Column:
    """How much two shares differ."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, bits: int = 64) -> DataFrame:
    """How the sources in ``docs`` (text, lang, source) differ: lang, source, part, item, value, rank.

    Terms are stretches of letters A-Z, in lower case, and of characters beyond
    ASCII.  A language keeps those found in at least ``least_docs`` of its
    documents.  Part ``pair`` has a row for every other source of the language,
    valued by the differences summed over all kept terms; part ``term`` has the
    ``top`` terms that the source uses more than its language.  Ranks start from
    1, largest value first, ties by text.

    Null texts, languages and sources are empty ones.  A source without any kept
    term is compared like the others; an empty table gives no rows.  Repeated
    rows count as documents of their own, very long texts are counted whole, and
    other columns are not used.  ``bits`` is the width of the digests.
    """
    counted = staged(term_counts(docs, bits), "term-counts")
    texts = staged(counted.where("term IS NOT NULL").groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")), "term-texts")
    shared = [r.digest for r in texts.where("low <> high").select("digest").collect()]  # about n² / 2^65 of n terms
    groups = counted.select("lang", "source").distinct()
    if shared:
        again = staged(term_counts(docs, bits, frozenset(shared)), "term-counts")
        counted = counted.join(F.broadcast(texts.where("low <> high").select("digest")), "digest", "left_anti").unionByName(again)

    sums = counted.where("digest IS NOT NULL").groupBy("source", *TERM).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy(*TERM)  # one row for each source
    sums = sums.select("source", *TERM, "n", F.sum("n").over(term).alias("everywhere"), F.sum("docs").over(term).alias("_docs"), (F.row_number().over(term.orderBy("source")) == 1).alias("_first"))
    kept = staged(sums.where(F.col("_docs") >= least_docs).drop("_docs"), "kept-terms")

    # One row for each source: its size, and those of its language.
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("_first").alias("_firsts"))
    lang = Window.partitionBy("lang")
    sizes = groups.join(sizes, ["lang", "source"], "left").fillna(0, ["total", "_firsts"])
    sizes = sizes.select("lang", "source", "total", F.sum("_firsts").over(lang).alias("kept"), F.sum("total").over(lang).alias("lang_total"))
    absent = share(F.lit(0), F.col("total"), F.col("kept")).alias("absent")
    sizes = staged(sizes.select("*", absent), "source-sizes")

    shares = kept.join(sizes, ["lang", "source"]).select(
        "source", *TERM, "absent",
        share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("everywhere"), F.col("lang_total"), F.col("kept")).alias("q"),
    )
    shares = staged(shares, "term-shares")

    # Sources against their language: texts are needed to break ties, so all ties at the last rank get theirs.
    group = Window.partitionBy("lang", "source")
    ranked = shares.where("p > q").withColumn("value", difference(F.col("p"), F.col("q")))
    ranked = ranked.withColumn("_place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("_place") <= top)
    named = ranked.join(texts, "digest").withColumn("item", F.when(F.col("name") == "", F.col("low")).otherwise(F.col("name")))
    place = F.row_number().over(group.orderBy(F.desc("value"), "item")).alias("rank")
    terms = named.select("lang", "source", F.lit("term").alias("part"), "item", "value", place).where(F.col("rank") <= top)
    return _pairs(shares, sizes).unionByName(terms)


def _pairs(shares: DataFrame, sizes: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language.

    Most terms are missing in most sources.  If all were missing in both, the sum
    would be the same difference for each; what the terms of one source and those
    found in both change about that is added.
    """
    other = sizes.select("lang", F.col("source").alias("item"), F.col("absent").alias("_there"))
    p, q, here, there = map(F.col, ("p", "_q", "absent", "_there"))
    pairs = sizes.join(other, "lang").where("source <> item")
    everywhere = pairs.select("lang", "source", "item", (F.col("kept") * difference(here, there)).alias("value"))

    alike = shares.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("n"))
    change = F.col("n") * (difference(p, there) - difference(here, there))
    alone = alike.join(other, "lang").where("source <> item").groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))

    second = shares.select(*TERM, F.col("source").alias("item"), F.col("p").alias("_q"), F.col("absent").alias("_there"))
    change = difference(p, q) - difference(p, there) - difference(here, q) + difference(here, there)
    both = shares.join(second, TERM).where("source < item").groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))

    turned = lambda df: df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    parts = everywhere.union(alone).union(turned(alone)).union(both).union(turned(both))
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
