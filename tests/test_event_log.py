"""The event log stored by day: repeated merges, late events, and what a reader opens."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import sorted_rows
from salesops.operators import funnel
from salesops.sources import tables
from salesops.sources.event_log import EventLog


def test_merging_again_in_other_pieces_changes_nothing(spark, odd_dir, scratch):
    events = tables.user_events(spark, odd_dir).where("event_date IS NULL OR event_date < '2024-01-06'")
    log = EventLog(spark, f"{scratch}/log")
    assert log.read().isEmpty() and log.trailing().isEmpty()
    for delivery in (events.where("event_id % 2 = 0"), events.where("event_id % 3 = 0"), events, events):
        log.merge(delivery)
    expected = sorted_rows(events.distinct().withColumn("event_day", F.to_date("event_date")).collect())
    assert sorted_rows(log.read().collect()) == expected
    log.compact()
    assert len(log._parts()) == 1
    log.merge(events)
    assert sorted_rows(log.read().collect()) == expected


def test_a_merge_that_stopped_is_invisible(spark, odd_dir, scratch):
    events = tables.user_events(spark, odd_dir).where("event_date < '2024-01-04'")
    log = EventLog(spark, f"{scratch}/log")
    log.merge(events.where("event_id % 2 = 0"))
    before = log.read().count()
    stopped = events.withColumn("event_day", F.to_date("event_date"))
    stopped.write.partitionBy("event_day").parquet(f"{scratch}/log/events/part=99999999T000000")
    assert log.read().count() == before
    log.merge(events)
    assert log.read().count() == events.select("event_id").distinct().count()


def test_a_funnel_over_the_log_opens_only_its_days(spark, sf001, scratch):
    events = tables.user_events(spark, sf001).where("event_date > '2024-06-20'")
    log = EventLog(spark, f"{scratch}/log")
    log.merge(events)
    recent = log.trailing(days=3)
    assert funnel.funnel_stages(recent).collect() == funnel.funnel_stages(funnel.trailing_window(events, days=3)).collect()
    days = {f.split("event_day=")[1][:10] for f in recent.inputFiles() if "event_day=" in f}
    opened = recent.select(F.input_file_name().alias("file")).distinct().count()
    assert opened <= 4 < len(days)
    assert "PartitionFilters: [isnotnull(event_day" in recent._jdf.queryExecution().toString()
