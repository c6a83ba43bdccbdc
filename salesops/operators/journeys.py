"""The order in which users go through the funnel, and the sources on their way.

One account can cause a large share of all events, so no step sorts the whole
history of a user: events are first summed up by day or hour, and only the
summaries are put in order for each user.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesops.functions.numeric import safe_divide
from salesops.operators.funnel import PURCHASE, STAGES
from salesops.operators.lookup import lookup
from salesops.sources.workspace import written


def users_in_order(events: DataFrame, stages: Sequence[str] = STAGES, heavy: int = 1_000_000) -> DataFrame:
    """Users who take ``stages`` in order, each at the instant of the one before or up to 24 hours after it.

    One row per stage: stage_number, stage, users, step_rate and overall_rate.

    Events of one stage on one calendar day lie less than 24 hours apart, so the
    times that may follow them are one span: from the first of them to 24 hours
    after the last.  A day's events are therefore judged by the first event of
    the stage before on the same day and the last one on the day before.
    """
    reached, counts = None, []
    for number, stage in enumerate(stages, 1):
        rows = events.where((F.col("event_type") == stage) & F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        rows = rows.select("user_id", F.to_date("event_date").alias("day"), "event_date")
        if reached is not None:
            same = reached.select("user_id", "day", F.col("first").alias("since"), F.lit(None).cast("timestamp_ntz").alias("until"))
            after = reached.select("user_id", F.date_add("day", 1).alias("day"), F.lit(None), F.col("last") + F.expr("INTERVAL 1 DAY"))
            spans = same.union(after).groupBy("user_id", "day").agg(F.min("since").alias("since"), F.max("until").alias("until"))
            rows = lookup(rows, spans, ["user_id", "day"], heavy).where("event_date >= since OR event_date <= until")
        days = rows.groupBy("user_id", "day").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
        reached = written(days, "users-in-order")
        counts.append(reached.agg(F.count_distinct("user_id").alias("users")).select(F.lit(number).alias("stage_number"), F.lit(stage).alias("stage"), "users"))
    table = counts[0]
    for count in counts[1:]:
        table = table.unionByName(count)
    along = Window.orderBy("stage_number")  # one row for each stage
    return table.select(
        "stage_number", "stage", "users",
        (safe_divide("users", F.lag("users").over(along)) * 100).alias("step_rate"),
        (safe_divide("users", F.first("users").over(along)) * 100).alias("overall_rate"),
    )


def source_steps(events: DataFrame) -> DataFrame:
    """How often users go from one traffic source to the next on the way to a purchase.

    Rows ``origin``, ``target``, ``outcome``, ``steps``, ``revenue``: from a
    source (NULL at the start of a journey) to another, or to the ``outcome``
    sale or loss.  Events follow each other by time, then ``event_id``; a
    purchase ends a journey.  ``revenue`` is that of the sales.  Rows that repeat
    an ``event_id`` count once.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("traffic_source").isNotNull() & F.col("event_date").isNotNull())
    what = F.struct("event_date", "event_id", F.col("traffic_source").alias("source"), F.coalesce(F.col("event_type") == PURCHASE, F.lit(False)).alias("sale"))
    known = known.select("user_id", F.date_trunc("hour", "event_date").alias("hour"), what.alias("event"), "amount")
    origin = lambda before: F.when(~before["sale"], before["source"]).alias("origin")
    none = F.lit(None).cast("string")

    # Within an hour of a user.
    before = F.lag("event").over(Window.partitionBy("user_id", "hour").orderBy("event"))
    rows = known.withColumn("before", before).where("before IS NULL OR before.event_id <> event.event_id")
    moves = rows.where("before IS NOT NULL").select(origin(F.col("before")), F.col("event.source").alias("target"), none.alias("outcome"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    sales = rows.where("event.sale").select("event.source", none, F.lit("sale"), "amount")

    # From one hour of a user to the next.
    hours = known.groupBy("user_id", "hour").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    order = Window.partitionBy("user_id").orderBy("hour")
    hours = hours.select("first", "last", F.lag("last").over(order).alias("before"), F.lead("hour").over(order).isNull().alias("ends"))
    nothing = F.lit(None).cast("decimal(18,2)")
    entries = hours.select(origin(F.col("before")), "first.source", none, nothing)
    losses = hours.where("ends AND NOT last.sale").select("last.source", none, F.lit("loss"), nothing)

    steps = moves.union(sales).union(entries).union(losses)
    return steps.groupBy("origin", "target", "outcome").agg(F.count("*").alias("steps"), F.sum("amount").alias("revenue"))


def removal_effects(steps: list) -> dict[str, float | None]:
    """The share of purchases that each source carries: those lost if every step into it led nowhere.

    ``steps`` are the rows of ``source_steps``.  NULL without any purchase.
    """
    sources = sorted({r.target for r in steps if r.target is not None})
    if not any(r.outcome == "sale" for r in steps):
        return dict.fromkeys(sources)
    place = {s: i + 1 for i, s in enumerate(sources)} | {None: 0}
    moves, sold = np.zeros((len(place), len(place))), np.zeros(len(place))
    total = np.zeros(len(place))
    for r in steps:
        if r.origin is not None and r.origin == r.target:
            continue  # staying at a source changes no chance
        total[place[r.origin]] += r.steps
        if r.outcome is None:
            moves[place[r.origin], place[r.target]] += r.steps
        elif r.outcome == "sale":
            sold[place[r.origin]] += r.steps
    visits = np.linalg.inv(np.eye(len(place)) - moves / total[:, None])
    reach = visits @ (sold / total)
    seen = visits[0] / visits.diagonal()  # the chance to come by a source at all
    return {s: float(seen[i] * reach[i] / reach[0]) for s, i in place.items() if s is not None}


def source_revenue_credit(events: DataFrame) -> DataFrame:
    """Purchase revenue shared among traffic sources by how many purchases would be lost without each.

    Columns traffic_source, removal_effect and credited_revenue; the credits
    sum to all revenue.  The steps between sources are counted by Spark; one
    row for each pair of sources reaches the driver, where the chances are solved.
    """
    steps = source_steps(events).collect()
    effects = removal_effects(steps)
    revenue = float(sum(r.revenue for r in steps if r.revenue is not None))
    total = sum(e for e in effects.values() if e is not None)
    rows = [(s, e, None if e is None else revenue * e / total) for s, e in effects.items()]
    return events.sparkSession.createDataFrame(rows, "traffic_source string, removal_effect double, credited_revenue double")
