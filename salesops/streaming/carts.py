"""Abandoned carts, reported from the event log as it arrives.

A cart is settled once so much time has passed that no purchase can come in
any more.  What a user does within one calendar day lies less than 24 hours
apart, so all but the last event of a day are followed in time, and the first
and last event of each user and day are all that has to be kept.  Every
micro-batch adds such rows of its own, and since they are minima and maxima, a
batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesops.functions.temporal import date_literal, ntz_literal
from salesops.operators.funnel import CART, PURCHASE
from salesops.sources.schemas import USER_EVENTS
from salesops.sources.workspace import job_dir
from salesops.streaming.jobs import read_stream, stream_path

LATEST_ARRIVAL = dt.timedelta(days=3)
TIME_TO_BUY = dt.timedelta(days=1)
SETTLED_AFTER = LATEST_ARRIVAL + TIME_TO_BUY
FILES_PER_BATCH = 16

_EVENT = "event_date timestamp_ntz, bought boolean, event_id long, session_id string, traffic_source string, amount decimal(18,2)"
_DAYS = f"user_id long, first timestamp_ntz, last struct<{_EVENT.replace(' ', ':').replace(',:', ',')}>, event_day date"
_REPORTED = "event_id long, user_id long, session_id string, traffic_source string, cart_time timestamp_ntz, cart_value decimal(18,2)"


def user_days(events: DataFrame) -> DataFrame:
    """The first time and the last event of each user's carts and purchases on each day.

    Events that arrive more than three days late don't count.  At one instant a
    purchase comes last, and otherwise the cart with the largest ``event_id``.
    """
    in_time = F.col("received_at") <= F.col("event_date") + F.expr(f"INTERVAL {LATEST_ARRIVAL.days} DAYS")
    counted = events.where(F.col("user_id").isNotNull() & F.col("event_type").isin(CART, PURCHASE) & in_time)
    last = F.max(F.struct("event_date", (F.col("event_type") == PURCHASE).alias("bought"), "event_id", "session_id", "traffic_source", "amount"))
    return counted.groupBy("user_id", F.to_date("event_date").alias("event_day")).agg(F.min("event_date").alias("first"), last.alias("last"))


def abandoned(days: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Carts from ``since`` up to before ``until`` that neither a purchase nor another cart followed within 24 hours."""
    days = days.groupBy("user_id", "event_day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("user_id").orderBy("event_day"))  # one row for each day
    alone = days.withColumn("following", following).where(
        ~F.col("last.bought") & (F.col("last.event_date") < ntz_literal(until))
        & (F.col("following").isNull() | (F.col("following") > F.col("last.event_date") + F.expr(f"INTERVAL {TIME_TO_BUY.days} DAYS")))
    )
    if since is not None:
        alone = alone.where(F.col("last.event_date") >= ntz_literal(since))
    return alone.select(
        "last.event_id", "user_id", "last.session_id", "last.traffic_source",
        F.col("last.event_date").alias("cart_time"), F.col("last.amount").alias("cart_value"),
    )


class CartReports:
    """Abandoned carts reported so far, and what is needed to find more, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _clock(self, before: int | None = None) -> dt.datetime | None:
        """The latest arrival in all batches, or in those before batch ``before``."""
        try:
            clock = self.spark.read.schema("batch long, latest timestamp_ntz").parquet(f"{self.root}/clock")
        except AnalysisException:
            return None
        return (clock if before is None else clock.where(F.col("batch") < before)).agg(F.max("latest")).first()[0]

    def take(self, events: DataFrame, batch: int) -> None:
        """Add one micro-batch and report the carts that it settles."""
        spark = self.spark
        latest = events.agg(F.max("received_at")).first()[0]
        if latest is None:
            return
        before = self._clock(batch)
        attempt = uuid.uuid4().hex
        user_days(events).write.parquet(f"{self.root}/days/batch={batch}/attempt={attempt}")
        now = latest if before is None else max(latest, before)
        since = None if before is None else before - SETTLED_AFTER
        known = spark.read.schema(_DAYS).parquet(f"{self.root}/days/batch=*/attempt=*")
        if since is not None:
            known = known.where(F.col("event_day") >= date_literal(since.date()))
        known = known.where(F.col("event_day") <= date_literal((now - LATEST_ARRIVAL).date()))
        abandoned(known, since, now - SETTLED_AFTER).write.parquet(f"{self.root}/reported/batch={batch}/attempt={attempt}")
        # The clock moves on last: a batch that stops before it is repeated as a whole.
        spark.createDataFrame([(batch, latest)], "batch long, latest timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{self.root}/clock")

    def read(self) -> DataFrame:
        """Every reported cart; a batch that was repeated reports the same ones."""
        try:
            reported = self.spark.read.schema(_REPORTED).parquet(f"{self.root}/reported/batch=*/attempt=*")
        except AnalysisException:
            return self.spark.createDataFrame([], _REPORTED)
        return reported.dropDuplicates(["event_id"])

    def follow(self, events: DataFrame) -> None:
        """Take all that has arrived in the stream ``events`` since the last call."""
        writer = events.writeStream.queryName("abandoned_carts").option("checkpointLocation", f"{self.root}/checkpoint")
        writer.foreachBatch(self.take).trigger(availableNow=True).start().awaitTermination()


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts that users left behind, reported once each from the event log read as a stream."""
    reports = CartReports(spark, job_dir(spark, "abandoned_carts", data_dir))
    reports.follow(read_stream(spark, stream_path(data_dir, "user_events"), USER_EVENTS, FILES_PER_BATCH))
    return reports.read()
