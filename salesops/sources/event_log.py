"""An event log without repeated deliveries, stored by the day on which events happened.

``merge`` adds a delivery's new events to the days they belong to, however
late they arrive.  It writes them to a new folder and then lists that folder
in the log's index, so a merge that stops half-way is invisible and can simply
be repeated: events that are already stored are left out.  Readers that filter
on ``event_day`` open the files of those days only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from salesops.functions.temporal import date_literal, ntz_literal
from salesops.sources.schemas import USER_EVENTS
from salesops.sources.workspace import new_run_id

STORED_EVENTS = StructType([*USER_EVENTS.fields, StructField("event_day", DateType())])


class EventLog:
    """The event log kept below the folder ``root``; one job at a time may write to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _parts(self) -> list[str]:
        """The folders that hold the log: the latest compacted one and all merged after it."""
        try:
            index = self.spark.read.schema("part string, whole boolean").parquet(f"{self.root}/index").collect()
        except AnalysisException:
            return []
        start = max((r.part for r in index if r.whole), default="")
        return sorted({r.part for r in index if r.part >= start})

    def _add(self, events: DataFrame, whole: bool) -> None:
        part = new_run_id()
        # Large days are split over several tasks and small ones put together.
        events.hint("rebalance", "event_day").write.partitionBy("event_day").parquet(f"{self.root}/events/part={part}")
        entry = self.spark.createDataFrame([(part, whole)], "part string, whole boolean")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/index")

    def read(self) -> DataFrame:
        """All events, each once, with ``event_day``: the date of ``event_date``."""
        paths = [f"{self.root}/events/part={p}" for p in self._parts()]
        if not paths:
            return self.spark.createDataFrame([], STORED_EVENTS)
        reader = self.spark.read.schema(STORED_EVENTS).option("basePath", f"{self.root}/events")
        return reader.parquet(*paths).select(*STORED_EVENTS.names)

    def merge(self, delivery: DataFrame) -> None:
        """Add the events of ``delivery`` that the log doesn't have yet.

        Rows with one ``event_id`` are copies.  Only the ids of the days in the
        delivery are read from the log.
        """
        delivery = delivery.withColumn("event_day", F.to_date("event_date"))
        days = [r.event_day for r in delivery.select("event_day").distinct().collect()]
        stored = F.col("event_day").isin([d for d in days if d is not None])
        if None in days:
            stored = stored | F.col("event_day").isNull()
        known = self.read().where(stored).select("event_id")
        new = delivery.dropDuplicates(["event_id"]).join(known, "event_id", "left_anti").select(*STORED_EVENTS.names)
        self._add(new, whole=False)

    def compact(self) -> None:
        """Put the files of each day together; later reads start from them."""
        self._add(self.read(), whole=True)

    def trailing(self, days: int = 30) -> DataFrame:
        """Events of the ``days`` times 24 hours up to the latest one, read from their own days only."""
        last_day = self.read().agg(F.max("event_day")).first()[0]
        if last_day is None:
            return self.read().where(F.lit(False))
        latest = self.read().where(F.col("event_day") == date_literal(last_day)).agg(F.max("event_date")).first()[0]
        start = latest - dt.timedelta(days=days)
        return self.read().where((F.col("event_day") >= date_literal(start.date())) & (F.col("event_date") >= ntz_literal(start)))
