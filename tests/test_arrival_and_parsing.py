"""Streams fed out of order, strict timestamps, and means over many rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from salesops.functions.temporal import parse_iso_lenient, parse_timestamp_strict
from salesops.operators.sales import executive_summary
from salesops.sources.schemas import USER_EVENTS
from salesops.streaming import jobs


def _purchase(spark, folder, name, event_id, received, age_days):
    """One made-up purchase in a file of its own, last written ``age_days`` ago."""
    row = {"event_id": event_id, "user_id": 1, "event_type": "purchase", "traffic_source": "email",
           "amount": decimal.Decimal("10.00"), "event_date": received, "received_at": received}
    target = f"{folder}/{name}"
    spark.createDataFrame([tuple(row.get(f.name) for f in USER_EVENTS.fields)], USER_EVENTS).coalesce(1).write.parquet(target)
    part = next(f for f in os.listdir(target) if f.startswith("part-"))
    os.makedirs(f"{folder}/in", exist_ok=True)
    os.rename(f"{target}/{part}", f"{folder}/in/{name}.parquet")
    when = dt.datetime.now().timestamp() - 86_400 * age_days
    os.utime(f"{folder}/in/{name}.parquet", (when, when))


def test_late_files_and_redeliveries_count_once(spark, scratch):
    day = dt.datetime(2024, 5, 1)
    run = lambda: jobs.run_to_change_log(
        jobs.source_revenue(jobs.read_stream(spark, f"{scratch}/in", USER_EVENTS, 1)), f"{scratch}/out", "late"
    ).awaitTermination()
    _purchase(spark, scratch, "newest", 3, day + dt.timedelta(days=9), 3)
    _purchase(spark, scratch, "oldest", 1, day, 2)
    run()
    _purchase(spark, scratch, "again", 3, day + dt.timedelta(days=9), 1)
    _purchase(spark, scratch, "old_file", 2, day + dt.timedelta(days=1), 20)
    run()
    schema = jobs.source_revenue(spark.createDataFrame([], USER_EVENTS)).schema
    assert [tuple(r) for r in jobs.latest_state(spark, f"{scratch}/out", ["traffic_source"], schema).collect()] == [
        ("email", 3, decimal.Decimal("30.00"))
    ]


@pytest.mark.parametrize("text", ["2024", "2024-06", "2024-06-01 10:00:00+05:00", "2024-06-01\n", "2024-02-30"])
def test_incomplete_timestamps_fail(spark, text):
    with pytest.raises(Exception, match="unreadable"):
        spark.createDataFrame([(text,)], "t string").select(parse_timestamp_strict("t")).collect()


def test_full_timestamps_are_read(spark):
    rows = spark.createDataFrame([("2024-06-01",), ("2024-06-01 10:00:00.25",), (None,)], "t string")
    assert [r[0] for r in rows.select(parse_timestamp_strict("t")).collect()] == [
        dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1, 10, 0, 0, 250_000), None
    ]


def test_date_before_a_line_break_is_unreadable(spark):
    rows = spark.createDataFrame([("2023-01-01\n",), ("2023-01-01",)], "t string")
    assert [r[0] for r in rows.select(parse_iso_lenient("t")).collect()] == [None, dt.datetime(2023, 1, 1)]


def test_mean_order_value_is_rounded_once(spark):
    cents = F.when(F.col("id") < 10_000, 10.02).otherwise(10.03).cast("decimal(18,2)")
    sales = spark.range(20_001).select(
        cents.alias("amount"), F.lit(1).cast("decimal(18,2)").alias("cost"), F.lit(1).alias("customer_id"),
        F.lit("2024-06-01").cast("timestamp_ntz").alias("sale_date"),
    )
    assert float(executive_summary(sales).first()["avg_order_value"]) == 10.03
