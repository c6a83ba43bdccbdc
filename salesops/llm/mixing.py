"""Mixing sources to target weights, with weights that change during training.

Each source gets a target number of words.  Its documents, in a fixed random
order and repeated if the target exceeds what the source has, cover that target
like a tape; integrating the source's weight schedule says how much of the
tape is used up by any moment of training, and inverting that integral gives
every document copy its moment.  Sorting all copies by it yields the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesops.llm.staging import parallelism, staged

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source whose sizes are added up apart, so that a source can have most of all rows.
_PARTS_BITS = 12


def source_targets(sources: DataFrame, weights: Sequence[float], most: float = 3.0) -> DataFrame:
    """``sources`` (source, source_size) with source_no and the target number of words.

    The weights repeat over the sources in code point order, null last.  The
    targets share the size of all sources by weight but stop at ``most`` times
    their source's size; what exceeds that goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    number = F.row_number().over(order)
    sources = sources.withColumn("source_no", number).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") - 1) % len(weights) + 1)
    )
    # Sources reach their limit in the order of limit / weight.  Every prefix of that order, taken as
    # those that stop at the limit, gives the rest a level of words per weight; the first level that
    # the next source can bear is the one.
    ratio = most * F.col("source_size") / F.col("_weight")
    upward = Window.orderBy("_ratio", "source_no")
    everything = upward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = upward.rowsBetween(Window.unboundedPreceding, -1)
    onward = upward.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stopped = F.coalesce(most * F.sum("source_size").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - stopped) / F.sum("_weight").over(onward)
    leveled = sources.withColumn("_ratio", ratio).withColumn("_level", level)
    fits = F.when(F.col("_level") <= F.col("_ratio") * (1 + 1e-12), F.struct("_ratio", "source_no", "_level"))
    found = F.min(fits).over(everything)["_level"]
    target = F.least(most * F.col("source_size"), F.coalesce(found, F.lit(0.0)) * F.col("_weight"))
    return leveled.withColumn("target", target).select("source", "source_no", "source_size", "target")


def moment(share: Column, ramp: Column) -> Column:
    """When a source has used up ``share`` (0 to 1) of its target.

    The source's weight runs linearly from 1 to ``ramp`` (0 or more) over the
    training; this inverts its integral.
    """
    return (1 + ramp) * share / (1 + F.sqrt(1 + (ramp * ramp - 1) * share))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), ramps: Sequence[float] = (0.5, 1, 2), most: int = 3) -> DataFrame:
    """How often, and when, the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words; a null text has none), source_size, target,
    copies, and moments: a training time from 0 to 1 for each copy.  ``ramps``
    repeat over the sources like the weights: how many times its first weight a
    source has at the end.  A source's words miss its target by a thousandth, or
    by less than the smallest document that is left.  Rows that repeat a ``doc_id`` count as documents of
    their own.  The result doesn't depend on how rows are stored.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = staged(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id").alias("_order")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(source_targets(sizes, weights, most), "source-targets")
    key = sources.withColumnRenamed("source", "_source")
    rows = sized.join(key, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-9)
    rows = rows.withColumn("_whole", whole).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    # Documents of over a hundredth of the last, partial round come first, so that short ones can fill up what they leave.
    part = F.shiftrightunsigned("_order", 64 - _PARTS_BITS)
    rows = rows.withColumn("_part", F.when(F.col("size") * 100 > F.col("_rest"), part - (1 << _PARTS_BITS)).otherwise(part))

    # Where each document begins on its source's tape.
    parts = rows.groupBy("source_no", "_part").agg(F.sum("size").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("source_no").orderBy("_part")) - F.col("_n")
    along = Window.partitionBy("source_no", "_part").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_end", F.sum("size").over(along))
    rows = rows.join(parts.select("source_no", "_part", before.alias("_before")), ["source_no", "_part"])
    rows = rows.withColumn("_begin", F.col("_before") + F.col("_end") - F.col("size"))
    rows = rows.withColumn("_again", F.col("_begin") + F.col("size") <= F.col("_rest")).withColumn("_last", F.col("_begin"))
    rows = staged(rows.withColumn("_row", F.monotonically_increasing_id()), "tape")

    # A long document can end the last, partial round early.  Those that still fit are laid out anew until little is missing.
    while True:
        used = rows.groupBy("source_no").agg(F.sum(F.when(F.col("_again"), F.col("size")).otherwise(0)).alias("_used"), F.first("_rest").alias("_rest"), F.first("target").alias("target"))
        short = staged(used.select("source_no", "_used", (F.col("_rest") - F.col("_used")).alias("_gap"), "target"), "gaps")
        fitting = rows.where("NOT _again AND size > 0").join(short.where("_gap > target / 1000").select("source_no", "_gap", "_used"), "source_no").where("size <= _gap")
        if fitting.isEmpty():
            break
        parts = fitting.groupBy("source_no", "_part").agg(F.sum("size").alias("_n"))
        parts = parts.select("source_no", "_part", before.alias("_earlier"))
        placed = fitting.withColumn("_end", F.sum("size").over(along)).join(parts, ["source_no", "_part"])
        placed = placed.withColumn("_end", F.col("_end") + F.col("_earlier")).where("_end <= _gap")
        placed = placed.select("_row", (F.col("_used") + F.col("_end") - F.col("size")).alias("_later"))
        rows = rows.join(placed, "_row", "left").withColumn("_again", F.col("_again") | F.col("_later").isNotNull())
        rows = staged(rows.withColumn("_last", F.coalesce("_later", "_last")).drop("_later"), "tape")

    # What is missing then is less than any document left: the one that comes nearest fills the gap, if that is nearer.
    open_rows = rows.where("NOT _again AND size > 0").join(short, "source_no")
    nearest = F.min(F.when(F.col("size") < 2 * F.col("_gap"), F.struct(F.abs(F.col("_gap") - F.col("size")), "_order", "_row")))
    filler = open_rows.groupBy("source_no").agg(nearest["_row"].alias("_row"), F.first("_used").alias("_filled")).where("_row IS NOT NULL")
    rows = rows.join(filler.select("_row", "_filled"), "_row", "left")
    fills = F.col("_filled").isNotNull()
    copies = F.when(F.col("size") > 0, F.col("_whole") + (F.col("_again") | fills).cast("long")).otherwise(0)
    last = F.coalesce("_filled", "_last")
    at = lambda n: F.when(n < F.col("_whole"), F.col("_begin")).otherwise(last) + n * F.col("source_size")
    ramp = F.element_at(F.array(*map(F.lit, map(float, ramps))), (F.col("source_no") - 1) % len(ramps) + 1)
    rounds = F.when(F.col("copies") > 0, F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))).otherwise(F.array().cast("array<int>"))
    moments = F.transform(rounds, lambda n: moment(F.least(F.lit(1.0), at(n) / F.col("target")), ramp))
    return rows.withColumn("copies", copies).select("doc_id", "size", "source_size", "target", "copies", moments.alias("moments"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: rows repeated or left out, with and sorted by their ``moment`` in training (0 to 1).

    Rows with one ``doc_id`` share their moments.  A column of ``docs`` named ``moment`` is replaced.
    """
    docs = docs.drop("moment")
    plan = plan_mix(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("moments").alias("_moments"))
    taken = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("moment", F.explode("_moments"))
    ordered = taken.repartitionByRange(parallelism(docs.sparkSession), "moment", "doc_id").sortWithinPartitions("moment", "doc_id")
    return ordered.select(*docs.columns, "moment")
