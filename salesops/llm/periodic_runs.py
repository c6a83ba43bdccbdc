"""Stretches of text that repeat themselves over and over, found and collapsed.

A run is a stretch of words with a period: words that far apart are identical.
Whether two places go on alike, and for how long, is answered from a difference
cover: of every 13 word positions only four are sampled, yet any two positions
are at most 12 words before two sampled ones.  The suffixes that begin at
sampled positions are sorted; the common length of two of them is the smallest
one between neighbours in that order, which a sparse table gives at once.

A run with period q holds at least 4 q words, so a grid of every third multiple
of q meets it.  Over all periods these harmonic grids have n log n points.  At
each, the common length forwards and backwards of the point and the word q
later gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesops.llm.token_ids import chunks

COVER, PERIOD = np.array([0, 1, 3, 9]), 13
#: How many periods a run has at least, and how many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
_POINTS = 1_000_000
_RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _shared_sample() -> np.ndarray:
    """By both remainders: how many words later two positions are both sampled."""
    sampled = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    table = np.empty((PERIOD, PERIOD), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            table[a, b] = np.flatnonzero(sampled[a : a + PERIOD] & sampled[b : b + PERIOD])[0]
    return table


SHARED_SAMPLE = _shared_sample()
_ROW = np.zeros(PERIOD, np.int64)
_ROW[COVER] = np.arange(len(COVER))


class CommonLengths:
    """How many words are identical from two positions of ``words`` (numbers) on.

    No answer may reach the end of ``words``, or exceed ``longest``.
    """

    def __init__(self, words: np.ndarray, longest: int):
        blocks = len(words) // PERIOD + 2
        self._words = np.concatenate([words, np.full((blocks + 2) * PERIOD - len(words), -1)])
        starts = COVER[:, None] + PERIOD * np.arange(blocks)
        # Blocks of 13 words from each sampled position on, numbered one word at a time.
        rank = np.zeros(starts.shape, np.int64)
        for i in range(PERIOD):
            rank = self._number(rank, self._words[starts + i])
        # Doubling: each level numbers blocks twice as long.  Samples of one remainder follow each other.
        levels = [rank]
        while PERIOD << (len(levels) - 1) < longest and levels[-1].max() + 1 < rank.size:
            step = 1 << (len(levels) - 1)
            ahead = np.full(rank.shape, -1, np.int64)
            ahead[:, :-step] = levels[-1][:, step:]
            levels.append(self._number(levels[-1], ahead))
        order = np.argsort(levels[-1], axis=None, kind="stable")
        self._place = np.empty(len(order), np.int64)
        self._place[order] = np.arange(len(order))
        self._place = self._place.reshape(rank.shape)
        self._table = [self._neighbours(order, levels)]
        while 2 << (len(self._table) - 1) < len(order):
            last, step = self._table[-1], 1 << (len(self._table) - 1)
            self._table.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _number(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Numbers for the pairs of two arrays, in their order."""
        _, numbers = np.unique((first * (int(second.max()) + 2) + second + 1).ravel(), return_inverse=True)
        return numbers.reshape(first.shape)

    @staticmethod
    def _neighbours(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common blocks of each sampled suffix and the one before it in the order."""
        width = levels[0].shape[1]
        row_a, a = np.divmod(order[1:], width)
        row_b, b = np.divmod(order[:-1], width)
        common = np.zeros(len(order), np.int32)
        for k in reversed(range(len(levels))):
            inside = (a < width) & (b < width)
            same = inside & (levels[k][row_a, np.minimum(a, width - 1)] == levels[k][row_b, np.minimum(b, width - 1)])
            common[1:] += same.astype(np.int32) << k
            a, b = a + (same << k), b + (same << k)
        return common

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words of positions ``a`` and ``b``, up to ``most``, compared one by one."""
        same = np.zeros(len(a), np.int64)
        left = np.arange(len(a))
        for i in range(PERIOD):
            left = left[(most[left] > i)]
            left = left[self._words[a[left] + i] == self._words[b[left] + i]]
            if not len(left):
                break
            same[left] += 1
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common length from each of ``a`` and the one of ``b`` beside it."""
        shift = SHARED_SAMPLE[a % PERIOD, b % PERIOD]
        length = self._compare(a, b, shift)
        on = np.flatnonzero(length == shift)
        a, b, shift = a[on] + shift[on], b[on] + shift[on], shift[on]
        one, two = (self._place[_ROW[x % PERIOD], x // PERIOD] for x in (a, b))
        low, high = np.minimum(one, two) + 1, np.maximum(one, two) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.empty(len(on), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            blocks[at] = np.minimum(self._table[k][low[at]], self._table[k][high[at] - (1 << k)])
        whole = blocks * PERIOD
        length[on] = shift + whole + self._compare(a + whole, b + whole, np.full(len(on), PERIOD))
        return length


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points and periods of the harmonic grids of texts, at most about a million at a time."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = -(-(sizes[text] - period) // (3 * period))
    upto = np.cumsum(points)
    first = 0
    while first < len(text):
        done = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, done + _POINTS, side="right")))
        n = points[first:last]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q = np.repeat(period[first:last], n)
        yield np.repeat(starts[text[first:last]], n) + 3 * q * number, q
        first = last


def periodic_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs in each of ``texts`` (word numbers from 0): text, start, length, period, in order of text, start and period.

    A run has at least six words and four periods, its smallest period, and no
    word beside it that continues the period.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    none = np.zeros(0, np.int64)
    if sizes.max(initial=0) < LEAST_WORDS:
        return none, none, none, none
    # Texts are set apart by -1, which ends every comparison within a text.
    words = np.full(int((sizes + 1).sum()) + 1, -1, np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    for start, text in zip(starts.tolist(), texts):
        words[start : start + len(text)] = text
    found = []
    for i, q in _grid(starts, sizes):
        same = words[i] == words[i + q]
        found.append(np.stack([i[same], q[same]]))
    i, q = np.concatenate(found, 1)
    if not len(i):
        return none, none, none, none
    longest = int(sizes.max())
    after = CommonLengths(words, longest)(i, i + q)
    last = len(words) - 1
    before = CommonLengths(words[::-1], longest)(last - i - q, last - i) - 1
    start, length = i - before, before + after + q
    kept = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
    # One row for each stretch: its smallest period.
    rows = np.unique(np.stack([start[kept], length[kept], q[kept]], 1), axis=0)
    if len(rows):
        rows = rows[np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    text = np.searchsorted(starts, rows[:, 0], side="right") - 1
    return text, rows[:, 0] - starts[text], rows[:, 1], rows[:, 2]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every row of ``docs`` (doc_id, text) and its text without their repetitions.

    Returns doc_id, runs (start, length and period in words, by start, then
    period) and collapsed: the words joined by single spaces, less those that any
    run contains after its first period.  Words are separated by ASCII white
    space and compared exactly.  Null, empty and blank texts have no runs and
    collapse to an empty text; very long texts are taken whole.  Rows are judged
    one by one, so repeated rows and a null ``doc_id`` stay as they are; other
    columns are not used.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            number = defaultdict(count().__next__)
            split = [t.encode("utf-8", "replace").split() for t in texts]
            text, start, length, period = periodic_runs([np.fromiter(map(number.__getitem__, w), np.int64, len(w)) for w in split])
            bounds = np.searchsorted(text, np.arange(len(split) + 1))
            for d in np.unique(text).tolist():
                change = np.zeros(len(split[d]) + 1, np.int64)
                part = slice(bounds[d], bounds[d + 1])
                np.add.at(change, start[part] + period[part], 1)
                np.add.at(change, start[part] + length[part], -1)
                split[d] = [split[d][i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                    pa.array([b" ".join(w) for w in split], pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, {_RUNS}")
