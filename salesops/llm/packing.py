"""Packing token pieces into training sequences of a fixed length.

Best-fit packing looks at lengths, not at documents: the number of pieces of
each length (2,048 numbers at most, whatever the corpus) is enough to plan
every sequence.  The plan gives runs of pieces of one length, in rank order,
their sequences and offsets; pieces then find their slot by length and rank.

Where pieces have a moment in training, successive ranges of it are planned one
by one and their sequences numbered on, so that sequences follow the training.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesops.llm.staging import parallelism, staged
from salesops.llm.token_ids import encoded_chunks

_PIECES = "piece int, start long, length long, ids binary"
_PLAN = "_range int, _sequences long, _stride long, length long, _first_rank long, _last_rank long, _first_sequence long, offset long"
#: Plans of so many rows at most are sent to where the pieces are.
_SMALL_PLAN = 1_000_000


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2_048, end_id: int = 0, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text), each document cut into pieces of at most ``capacity`` ids.

    ``end_id`` closes every document; a null text is empty, so it has that id
    alone.  All pieces but the first of a document have ``capacity`` ids.
    ``ids`` holds them as little-endian unsigned 32-bit integers.  Each piece
    has the columns ``keep`` of its document.
    """
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded in encoded_chunks(batches, "text", tokenizer, end):
            bounds = np.frombuffer(encoded.buffers()[1], np.int32)[: len(encoded) + 1] // 4
            totals = np.diff(bounds)
            parts = -(-totals // capacity)
            rows = np.repeat(np.arange(len(encoded)), parts)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.maximum(0, totals[rows] - (parts[rows] - piece) * capacity)
            offsets = np.append(bounds[rows] + starts, bounds[-1]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(rows)) for c in keep),
                    pa.array(piece, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(4 * offsets), encoded.buffers()[2]]),
                ],
                names=[*keep, "piece", "start", "length", "ids"],
            )

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(cut, f"{kept}, {_PIECES}")


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Each entry (length, first_rank, last_rank, first_sequence, offset) puts the
    pieces of one length with these ranks into consecutive sequences, all at
    one offset.  Longest lengths go first, each into the fullest sequences
    that still have room for it.
    """
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free length: runs (first sequence, how many)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for free in [*sorted(r for r in rooms if r >= length), capacity]:
            each = free // length
            runs = rooms.pop(free, []) if free < capacity else []
            while left and (runs or free == capacity):
                first, n = runs.pop() if runs else (opened, -(-left // each))
                if free == capacity:
                    opened += n
                full = min(n, left // each)
                for layer in range(each if full else 0):
                    plan.append((length, rank, rank + full - 1, first, capacity - free + layer * length))
                    rank += full
                if full:
                    rooms[free - each * length].append((first, full))
                    left -= each * full
                if full < n and left:  # the last few share one sequence
                    for layer in range(left):
                        plan.append((length, rank, rank, first + full, capacity - free + layer * length))
                        rank += 1
                    rooms[free - left * length].append((first + full, 1))
                    full, left = full + 1, 0
                if full < n:
                    rooms[free].append((first + full, n - full))
            rooms[free].extend(runs)
    return plan


def plan_range(counts: dict[int, int], capacity: int, spread: bool) -> list[tuple[int, ...]]:
    """The best-fit plan of one range, each entry with the range's number of sequences and stride.

    With ``spread``, steps of the stride through the range's sequences (modulo
    their number) mix long and short pieces; otherwise the longest go first.
    """
    plan = best_fit_plan(counts, capacity)
    n = max(first + last_rank - first_rank + 1 for _, first_rank, last_rank, first, _ in plan)
    stride = int(0.618 * n) + 1 if spread else 1
    while math.gcd(stride, n) > 1:
        stride += 1
    return [(n, stride, *entry) for entry in plan]


def pack(pieces: DataFrame, capacity: int = 2_048, moment: str | None = None) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any more) with the sequence_id and offset where each belongs.

    Lengths run from 1 to ``capacity``.  Ids and repeated rows don't matter to
    the result: every row gets a slot of its own.  ``moment`` names a column
    with the time in training, from 0 to 1, at which a piece is due: sequences
    are then numbered by it, in steps of about a hundred sequences.  Columns
    named like the two new ones are replaced.
    """
    spark = pieces.sparkSession
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")
    # Ranks within a length are counted in parts, as one length may have a large share of all rows.
    if moment is None:
        ranges, number, ranked = 1, F.lit(0), pieces.where(F.col("length") < capacity)
    else:
        total = pieces.agg(F.sum("length")).first()[0] or 0
        ranges = max(1, total // (100 * capacity))
        number, ranked = F.least(F.floor(F.col(moment) * ranges), F.lit(ranges - 1)).cast("int"), pieces
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(-(-parallelism(spark) // ranges)))
    ranked = ranked.select("*", number.alias("_range"), part.alias("_part"))
    counts = staged(ranked.groupBy("_range", "length", "_part").agg(F.count("*").alias("_n")), "piece-lengths")

    def plan_one(lengths: pa.Table) -> pa.Table:
        counted = dict(zip(lengths["length"].to_pylist(), lengths["_n"].to_pylist()))
        rows = [(lengths["_range"][0].as_py(), *row) for row in plan_range(counted, capacity, moment is not None)]
        kinds = [pa.int32(), *[pa.int64()] * 7]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in _PLAN.split(", ")])

    # A range has ``capacity`` different lengths at most, however many pieces.
    histograms = counts.groupBy("_range", "length").agg(F.sum("_n").alias("_n"))
    plan = staged(histograms.groupBy("_range").applyInArrow(plan_one, _PLAN), "packing-plan")
    sizes = plan.groupBy("_range").agg(F.first("_sequences").alias("_own"))
    base = F.sum("_own").over(Window.orderBy("_range")) - F.col("_own")  # one row for each range
    plan = plan.join(sizes.select("_range", base.alias("_base")), "_range")
    plan = F.broadcast(plan) if plan.count() <= _SMALL_PLAN else plan

    before = F.sum("_n").over(Window.partitionBy("_range", "length").orderBy("_part")) - F.col("_n")
    within = Window.partitionBy("_range", "length", "_part").orderBy("doc_id", "piece")
    ranked = ranked.withColumn("_rank", F.row_number().over(within) - 1).join(
        counts.select("_range", "length", "_part", before.alias("_before")), ["_range", "length", "_part"]
    )
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    placed = ranked.join(plan, ["_range", "length"]).where("_rank BETWEEN _first_rank AND _last_rank")
    step = (F.col("_first_sequence") + F.col("_rank") - F.col("_first_rank")) * F.col("_stride") % F.col("_sequences")
    placed = placed.select(*pieces.columns, (F.col("_base") + step).alias("sequence_id"), "offset")
    if moment is not None:
        return placed
    # Pieces of full length take a sequence each, numbered below zero.
    full = pieces.where(F.col("length") == capacity)
    full = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from packed pieces with their ``ids``: sequence_id, ids, doc_ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = F.aggregate("_parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", joined.alias("ids"), F.col("_parts.doc_id").alias("doc_ids")
    )
