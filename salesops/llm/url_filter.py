"""Allowing or blocking web pages by their address.

Rules written by people decide the addresses they cover.  For all others, host
names such as ``cheappills`` are first split into words: the most likely split
under word frequencies, found with Viterbi's algorithm.  A multinomial naive
Bayes classifier then scores the words of host and path.  It learns which
pages are unwanted from a short list of topics: one word of it in the address,
or two different ones in the page's title.  So it also finds hosts whose names
say nothing, by the titles of their other pages.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of adult, gambling, pharmacy, credit, piracy, advertising and fraud sites.
UNWANTED = (
    "adult porn xxx sex escort nude casino poker slots bet bets betting gambling jackpot lottery pills viagra cialis "
    "pharmacy loans payday warez crack keygen torrent ads adserver popup tracker track spam phishing malware scam"
).split()
#: Everyday words that such names are joined with.
COMMON = "cheap free win best online buy farm live hot top fast easy cash money shop deals click my the".split()
_BUCKETS = 1 << 16
_LONGEST = 63  # letters in a part of a host name


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits: its host or a subdomain, and a path that begins like its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=len):
        name, slash, rest = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        found = F.when(fits & path.startswith(slash + rest), F.lit(rule)).otherwise(found)
    return found


class WordSplitter:
    """Splits joined words: Viterbi's algorithm over unigram frequencies."""

    def __init__(self, counts: dict[str, int]):
        self._total = math.log(sum(counts.values()) + 1)
        self._costs = {w: self._total - math.log(n) for w, n in counts.items() if n > 0}
        self._longest = max(map(len, self._costs), default=1)

    def split(self, name: str) -> list[str]:
        """The likeliest words of ``name``; a stretch without known words costs more with each letter."""
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - self._longest), end):
                cost = self._costs.get(name[start:end])
                if cost is None:
                    cost = self._total + 2.3 * (end - start)
                options.append((best[start] + cost, start))
            cost, start = min(options)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return words[::-1]


def address_words(splitter: WordSplitter, host: str, path: str) -> list[str]:
    """The words of an address: split host labels, then path tokens; numbers count as one word."""
    names = [w for label in re.findall(r"[^\W\d_]+|\d+", host) for w in (["0"] if label[0].isdigit() else splitter.split(label))]
    return names + ["/" + ("0" if w.isdigit() else w) for w in re.findall(r"[^\W_]+", path.lower())]


def title_words(html: Column) -> Column:
    """The lower-case words of a page's title."""
    return F.regexp_extract_all(F.lower(F.regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title>", 1)), F.lit(r"(\p{L}+)"))


def name_word_counts(titles: DataFrame, hosts: DataFrame, vocabulary: int) -> dict[str, int]:
    """How often each word of ``titles`` (words) that stands somewhere inside a name of ``hosts`` (host) is used.

    Above ``vocabulary`` such words, the rarest are left out.
    """
    names = hosts.select("host").distinct().select(F.explode(F.regexp_extract_all("host", F.lit(r"(\p{L}+)"))).alias("name")).distinct()
    starts = names.select("name", F.explode(F.expr("sequence(1, length(name))")).alias("start"))
    inside = starts.select(F.explode(F.expr(f"transform(sequence(1, least({_LONGEST}, length(name) - start + 1)), n -> substring(name, start, n))")).alias("word"))
    words = titles.select(F.explode("words").alias("word")).groupBy("word").count().join(inside.distinct(), "word", "left_semi")
    return {r["word"]: r["count"] for r in words.orderBy(F.desc("count"), "word").limit(vocabulary).collect()}


def judge_addresses(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], unwanted: Sequence[str] = UNWANTED, vocabulary: int = 200_000
) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict, score.

    ``rule`` is the longest fitting rule of ``allow`` and ``block``, or null;
    then ``score``, the classifier's probability that the address is unwanted,
    decides at a half.  Null and broken urls have an empty host and path and
    are allowed unless a rule says otherwise.  Word frequencies come from the
    whole titles of all pages; ``vocabulary`` bounds how many of the words found
    inside host names are used.  Repeated rows are judged alike, and count as often
    as they occur.
    """
    host, path = address_parts(F.col("url"))
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    topics = F.array(*map(F.lit, unwanted)) if unwanted else F.array().cast("array<string>")
    shown = pages.select(host.alias("host"), path.alias("path"), F.coalesce(title_words(F.col("html")), F.array()).alias("words"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", rule)
    counts = name_word_counts(shown, pages, vocabulary)
    usual = max(1, sum(counts.values()) // 1_000)
    counts |= {w: max(usual, counts.get(w, 0)) for w in [*unwanted, *COMMON]}
    listed = frozenset(unwanted)

    def reader():
        splitter = WordSplitter(counts)
        words = functools.lru_cache(100_000)(lambda host: address_words(splitter, host, ""))
        return lambda host, path: words(host) + address_words(splitter, "", path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, seen = reader(), Counter()
        for batch in batches:
            for host, path, titled in zip(*(c.to_pylist() for c in batch.columns)):
                words = read(host, path)
                bad = titled or any(w.lstrip("/") in listed for w in words)
                seen[-1, bad] += 1
                seen.update((zlib.crc32(w.encode()) % _BUCKETS, bad) for w in words)
        keys = list(seen)
        yield pa.RecordBatch.from_pydict({"bucket": [k[0] for k in keys], "bad": [k[1] for k in keys], "n": [seen[k] for k in keys]})

    titled = F.size(F.array_intersect("words", topics)) >= 2
    found = shown.select("host", "path", titled.alias("titled")).mapInArrow(count, "bucket long, bad boolean, n long").groupBy("bucket", "bad").agg(F.sum("n").alias("n"))
    table, rows = np.zeros((2, _BUCKETS)), np.ones(2)
    for r in found.collect():  # two rows for each bucket at most
        if r["bucket"] < 0:
            rows[int(r["bad"])] += r["n"]
        else:
            table[int(r["bad"]), r["bucket"]] += r["n"]
    used = table.sum(0) > 0
    table += 0.1  # unseen words; the totals count only words that either side has
    totals = np.maximum(table[:, used].sum(1, keepdims=True), 0.1)
    odds = np.where(used, np.log(table[1] / totals[1]) - np.log(table[0] / totals[0]), 0.0)
    prior = float(np.log(rows[1] / rows[0]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        for batch in batches:
            scores = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                total = prior + sum(odds[zlib.crc32(w.encode()) % _BUCKETS] for w in read(host, path))
                scores.append(1 / (1 + math.exp(-max(-700.0, min(700.0, total)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    judged = pages.mapInArrow(score, StructType([*pages.schema.fields, StructField("score", DoubleType())]))
    blocked = F.when(F.col("rule").isNull(), F.col("score") > 0.5).otherwise(F.col("rule").isin(list(block)))
    verdict = F.when(blocked, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
