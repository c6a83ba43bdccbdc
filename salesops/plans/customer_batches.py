"""Incremental cleaning: merge arriving batches of export lines into the clean table.

Every merge only adds files; nothing is rewritten or deleted.  A batch adds
three small tables, each in a new attempt folder:

``keys``
    the (customer_id, email) pairs whose first line, so far, is in this
    batch, with that line's ``row_seq`` (valid or not, so a later copy of an
    invalid line is still recognised as a repeat);
``target``
    the batch's clean rows: its first lines that pass validation;
``displaced``
    the ``row_seq`` of earlier first lines that this batch beats with a
    smaller ``row_seq`` for the same pair (only when batches arrive out of
    file order).

A merge reads the keys of earlier batches, writes its three tables and only
then appends its row to the merge log.  The clean table is the union of the
logged batches' rows minus every displaced ``row_seq``.  A merge stopped
half-way is invisible, a batch already in the log is skipped, so a restart
repeats no batch's effect, and each merge costs its batch plus a read of the
key history, never a rewrite of the table.

``compact`` folds every merged batch into one snapshot (its keys and clean
rows, written to new folders and listed in a snapshot log); later reads and
merges start from the latest snapshot plus the batches merged after it, so
their cost no longer grows with the number of batches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from salesops.operators import customers as ops
from salesops.sources.schemas import CLEAN_CUSTOMERS, RAW_CUSTOMERS
from salesops.sources.workspace import new_run_id

_LOG_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("keys_path", StringType(), False),
        StructField("target_path", StringType(), False),
        StructField("displaced_path", StringType(), False),
    ]
)
_KEY_SCHEMA = StructType(
    [RAW_CUSTOMERS["customer_id"], RAW_CUSTOMERS["email"], StructField("first_row_seq", LongType(), True)]
)
_DISPLACED_SCHEMA = StructType([StructField("row_seq", LongType(), True)])
_SNAPSHOT_SCHEMA = StructType(
    [
        StructField("snapshot_id", StringType(), False),
        StructField("batches", ArrayType(LongType(), False), False),
        StructField("keys_path", StringType(), False),
        StructField("target_path", StringType(), False),
    ]
)


def _same_pair(left: DataFrame, right: DataFrame, keys: list[str]):
    """Join condition on ``keys`` where NULL equals NULL, as in the grouping."""
    condition = left[keys[0]].eqNullSafe(right[keys[0]])
    for k in keys[1:]:
        condition = condition & left[k].eqNullSafe(right[k])
    return condition


class CustomerTable:
    """A clean customer table kept current by merging batches of raw lines."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of

    def _merged(self) -> list:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/log").collect()
        except AnalysisException:
            return []

    def _snapshot(self):
        try:
            snapshots = self.spark.read.schema(_SNAPSHOT_SCHEMA).parquet(f"{self.root}/snapshots").collect()
        except AnalysisException:
            return None
        return max(snapshots, key=lambda r: r.snapshot_id, default=None)

    def _state(self):
        """Latest snapshot (or None), and the merged batches it does not cover."""
        snapshot = self._snapshot()
        covered = set(snapshot.batches) if snapshot is not None else set()
        return snapshot, [r for r in self._merged() if r.batch_id not in covered]

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _key_history(self) -> DataFrame:
        snapshot, pending = self._state()
        paths = [r.keys_path for r in pending] + ([snapshot.keys_path] if snapshot is not None else [])
        return self._read(paths, _KEY_SCHEMA)

    def merge_batch(self, batch_id: int, lines: DataFrame) -> bool:
        """Merge one batch of raw lines; returns False when it was merged before."""
        if any(r.batch_id == batch_id for r in self._merged()):
            return False
        keys = list(ops.DEDUP_KEYS)
        batch_first = lines.groupBy(*keys).agg(F.min("row_seq").alias("first_row_seq"))
        # Only the batch's own pairs matter, so a small batch filters the history where it lies.
        history = self._key_history()
        earlier = (
            history.join(batch_first, _same_pair(history, batch_first, keys), "left_semi")
            .groupBy(*keys)
            .agg(F.min("first_row_seq").alias("_earlier"))
        )
        # One row per pair of this batch, beside its earlier first line if any;
        # kept while the batch's three tables are written from it.
        compared = (
            batch_first.join(earlier, _same_pair(batch_first, earlier, keys), "left")
            .select(*[batch_first[k] for k in keys], "first_row_seq", "_earlier")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        wins = F.col("_earlier").isNull() | (F.col("first_row_seq") < F.col("_earlier"))
        attempt = f"batch={int(batch_id)}/attempt={uuid.uuid4().hex}"
        paths = {
            "keys_path": f"{self.root}/keys/{attempt}",
            "target_path": f"{self.root}/target/{attempt}",
            "displaced_path": f"{self.root}/displaced/{attempt}",
        }
        try:
            compared.where(wins).select(*keys, "first_row_seq").write.parquet(paths["keys_path"])
            compared.where(wins & F.col("_earlier").isNotNull()).select(
                F.col("_earlier").alias("row_seq")
            ).write.parquet(paths["displaced_path"])
        finally:
            compared.unpersist()
        winners = self.spark.read.schema(_KEY_SCHEMA).parquet(paths["keys_path"])
        survivors = lines.join(winners.select(F.col("first_row_seq").alias("row_seq")), "row_seq", "left_semi")
        ops.clean_customers_from_firsts(survivors, self.as_of).write.parquet(paths["target_path"])
        entry = self.spark.createDataFrame(
            [(int(batch_id), paths["keys_path"], paths["target_path"], paths["displaced_path"])], _LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True

    def read(self) -> DataFrame:
        """The clean table as of the latest merged batch."""
        snapshot, pending = self._state()
        paths = [r.target_path for r in pending] + ([snapshot.target_path] if snapshot is not None else [])
        rows = self._read(paths, CLEAN_CUSTOMERS)
        displaced = self._read([r.displaced_path for r in pending], _DISPLACED_SCHEMA)
        return rows.join(displaced, "row_seq", "left_anti")

    def compact(self) -> bool:
        """Fold every merged batch into a new snapshot; returns False when there is nothing new."""
        snapshot, pending = self._state()
        if not pending:
            return False
        snapshot_id = new_run_id()
        keys_path = f"{self.root}/snapshot_keys/snapshot={snapshot_id}"
        target_path = f"{self.root}/snapshot_rows/snapshot={snapshot_id}"
        self._key_history().groupBy(*ops.DEDUP_KEYS).agg(
            F.min("first_row_seq").alias("first_row_seq")
        ).write.parquet(keys_path)
        self.read().write.parquet(target_path)
        covered = sorted({r.batch_id for r in pending} | (set(snapshot.batches) if snapshot is not None else set()))
        entry = self.spark.createDataFrame([(snapshot_id, covered, keys_path, target_path)], _SNAPSHOT_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/snapshots")
        return True
