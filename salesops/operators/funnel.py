"""Web funnel analysis over an event log.

The analysis window is the 30 days ending at the log's latest event.  The
anchor is found with one single-column aggregate; the resulting bound is a
literal, so the window filter is pushed into the Parquet scan and row groups
outside it are skipped.

Stage counts, buyer journeys and purchase revenue all come from one
aggregation keyed by user: per user the earliest time of each stage and the
user's purchase amounts.  Spark combines it on the map side, so one busy
account (a monitoring user with a tenth of all events, say) shrinks to one
row per task before the shuffle.  Stages are independent: a buyer need not
have viewed, and event order is ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.functions.numeric import r2, rate, safe_divide, sum_or_zero
from salesops.functions.temporal import MICROS_PER_MINUTE, micros_between, minutes_between, ntz_literal
from salesops.operators.reshape import share_of_total

# Funnel stages in order (event types matched exactly), their count columns,
# and the labels of the four transitions between adjacent stages.
STAGES = ("page_view", "add_to_cart", "checkout_start", "payment_info", "purchase")
STAGE_COUNT_COLUMNS = (
    "stage1_views", "stage2_cart", "stage3_checkout", "stage4_payment", "stage5_purchase",
)
TRANSITIONS = ("View to Cart", "Cart to Checkout", "Checkout to Payment", "Payment to Purchase")
CONVERSION_RATE_COLUMNS = (
    "view_to_cart_rate", "cart_to_checkout_rate", "checkout_to_payment_rate",
    "payment_to_purchase_rate",
)
VIEW, CART, PURCHASE = "page_view", "add_to_cart", "purchase"


def latest_instant(df: DataFrame, ts: str = "event_date"):
    """The latest non-null value of ``ts`` (a driver-side scalar), or None."""
    return df.agg(F.max(ts).alias("m")).first()["m"]


def trailing_window(
    df: DataFrame, ts: str = "event_date", days: int = 30, anchor: dt.datetime | None = None
) -> DataFrame:
    """Rows with ``ts`` at least ``anchor - days`` (bound included), nulls dropped.

    ``anchor`` defaults to the latest ``ts`` in ``df``: the data's own clock,
    not the wall clock.  The interval is exact (days times 24 hours).
    """
    if anchor is None:
        anchor = latest_instant(df, ts)
    if anchor is None:
        return df.where(F.lit(False))
    return df.where(F.col(ts) >= ntz_literal(anchor - dt.timedelta(days=days)))


def user_stage_times(events: DataFrame, stages=STAGES, user: str = "user_id") -> DataFrame:
    """Per user (NULL user included): earliest time of each stage, purchase amounts.

    Columns ``t1`` .. ``tN`` follow ``stages``; ``revenue`` sums the non-null
    amounts of the last stage's events and ``paid_orders`` counts them.
    """
    stages = list(stages)
    relevant = events.where(F.col("event_type").isin(stages))
    last = stages[-1]
    aggs = [
        F.min(F.when(F.col("event_type") == s, F.col("event_date"))).alias(f"t{i + 1}")
        for i, s in enumerate(stages)
    ]
    is_last = F.col("event_type") == last
    aggs += [
        sum_or_zero(F.when(is_last, F.col("amount"))).alias("revenue"),
        F.count(F.when(is_last, F.col("amount"))).alias("paid_orders"),
    ]
    return relevant.groupBy(user).agg(*aggs)


def summarize_users(per_user: DataFrame, stages=STAGES, user: str = "user_id") -> DataFrame:
    """One row from a per-user table of stage times (``t1`` .. ``tN``) and revenue.

    ``n1`` .. ``nN`` distinct users per stage; journey sums in whole
    microseconds for exact means; purchase revenue and paid orders.
    """
    known = F.col(user).isNotNull()
    t = {i: F.col(f"t{i}") for i in range(1, len(stages) + 1)}
    view, cart, buy = t[1], t[2], t[len(stages)]
    buyer = known & buy.isNotNull()
    legs = {
        "v2c": micros_between(view, cart),
        "c2p": micros_between(cart, buy),
        "v2p": micros_between(view, buy),
    }
    aggs = [F.count_if(known & t[i].isNotNull()).alias(f"n{i}") for i in t]
    aggs.append(F.count_if(buyer).alias("buyers"))
    for name, leg in legs.items():
        inside = F.when(buyer, leg)
        aggs.append(F.sum(inside).alias(f"{name}_us"))
        aggs.append(F.count(inside).alias(f"{name}_n"))
    aggs.append(sum_or_zero("revenue").alias("revenue"))
    aggs.append(F.coalesce(F.sum("paid_orders"), F.lit(0)).alias("paid_orders"))
    return per_user.agg(*aggs)


def funnel_summary(events: DataFrame, stages=STAGES, user: str = "user_id") -> DataFrame:
    """One row with everything the funnel reports need (see ``summarize_users``)."""
    return summarize_users(user_stage_times(events, stages, user), stages, user)


def user_source_stage_times(
    events: DataFrame, stages=STAGES, user: str = "user_id", by: str = "traffic_source"
) -> DataFrame:
    """Per (user, source), over every row: earliest time of each stage and purchase figures.

    ``t1`` .. ``tN`` follow ``stages``; ``revenue`` and ``paid_orders`` sum and
    count the non-null amounts of the last stage; ``stage_events`` counts its
    events.  NULL users and sources keep their own groups.  All funnel tables
    can be derived from this one aggregate, so a job that needs several of
    them shuffles the events once.
    """
    stages = list(stages)
    etype = F.col("event_type")
    is_last = etype == stages[-1]
    return events.groupBy(user, by).agg(
        *[F.min(F.when(etype == s, F.col("event_date"))).alias(f"t{i + 1}") for i, s in enumerate(stages)],
        sum_or_zero(F.when(is_last, F.col("amount"))).alias("revenue"),
        F.count(F.when(is_last, F.col("amount"))).alias("paid_orders"),
        F.count_if(is_last).alias("stage_events"),
    )


def users_from_sources(per_user_source: DataFrame, stages=STAGES, user: str = "user_id") -> DataFrame:
    """Fold a per-(user, source) table into per-user stage times and revenue."""
    k = len(list(stages))
    return per_user_source.groupBy(user).agg(
        *[F.min(f"t{i}").alias(f"t{i}") for i in range(1, k + 1)],
        sum_or_zero("revenue").alias("revenue"),
        F.coalesce(F.sum("paid_orders"), F.lit(0)).alias("paid_orders"),
    )


def by_source_from(per_user_source: DataFrame, stages=STAGES, user: str = "user_id", by: str = "traffic_source") -> DataFrame:
    """The per-source funnel table from a per-(user, source) table."""
    k = len(list(stages))
    known = F.col(user).isNotNull()
    counts = per_user_source.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count_if(known & F.col("t1").isNotNull()).cast("long").alias("views"),
        F.count_if(known & F.col("t2").isNotNull()).cast("long").alias("carts"),
        F.count_if(known & F.col(f"t{k}").isNotNull()).cast("long").alias("purchases"),
    )
    return _source_rates(counts, by)


def revenue_by_source_from(per_user_source: DataFrame, by: str = "traffic_source") -> DataFrame:
    """Revenue by source from a per-(user, source) table; sources with purchases only."""
    per_source = (
        per_user_source.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.sum("stage_events").alias("_events"), sum_or_zero("revenue").alias("_revenue"))
        .where(F.col("_events") > 0)
    )
    return _source_shares(per_source, by)


def funnel_stages(events: DataFrame, stages=STAGES) -> DataFrame:
    """One row of distinct users per stage, ``stage1_views`` .. ``stage5_purchase``."""
    summary = funnel_summary(events, stages)
    return summary.select(
        *[F.col(f"n{i + 1}").cast("long").alias(c) for i, c in enumerate(STAGE_COUNT_COLUMNS)]
    )


def _conversion_columns(n):
    steps = [rate(n[i + 1], n[i]).alias(name) for i, name in enumerate(CONVERSION_RATE_COLUMNS)]
    return steps + [rate(n[-1], n[0]).alias("overall_conversion_rate")]


def funnel_conversion(events: DataFrame, stages=STAGES) -> DataFrame:
    """Stage counts with stage-to-stage and overall conversion rates (may exceed 100)."""
    counts = funnel_stages(events, stages)
    n = [F.col(c) for c in STAGE_COUNT_COLUMNS]
    return counts.select(*n, *_conversion_columns(n))


def drop_off_from_counts(counts: DataFrame) -> DataFrame:
    """Drop-off rows from a row holding ``stage1_views`` .. ``stage5_purchase``."""
    n = [F.col(c) for c in STAGE_COUNT_COLUMNS]
    rows = [
        F.struct(
            F.lit(label).alias("stage_transition"),
            (n[i] - n[i + 1]).cast("long").alias("users_dropped"),
            rate(n[i] - n[i + 1], n[i]).alias("drop_off_rate"),
        )
        for i, label in enumerate(TRANSITIONS)
    ]
    return counts.select(F.inline(F.array(*rows)))


def funnel_drop_off(events: DataFrame, stages=STAGES) -> DataFrame:
    """Users lost between adjacent stages: a difference of counts, so it can be negative."""
    return drop_off_from_counts(funnel_stages(events, stages))


def user_journeys(events: DataFrame, stages=STAGES, user: str = "user_id") -> DataFrame:
    """One row per buyer: earliest view, cart and purchase times and the minutes between.

    Minutes are exact to the microsecond and unrounded; a missing end gives
    NULL and out-of-order events give negative durations.
    """
    per_user = user_stage_times(events, stages, user)
    view, cart, buy = F.col("t1"), F.col("t2"), F.col(f"t{len(list(stages))}")
    return per_user.where(F.col(user).isNotNull() & buy.isNotNull()).select(
        F.col(user),
        view.alias("view_time"),
        cart.alias("cart_time"),
        buy.alias("purchase_time"),
        minutes_between(view, cart).alias("view_to_cart_minutes"),
        minutes_between(cart, buy).alias("cart_to_purchase_minutes"),
        minutes_between(view, buy).alias("total_journey_minutes"),
    )


def _mean_minutes(name: str):
    mean_us = safe_divide(F.col(f"{name}_us"), F.col(f"{name}_n"))
    return r2(mean_us / F.lit(float(MICROS_PER_MINUTE)))


def time_to_conversion(events: DataFrame, stages=STAGES) -> DataFrame:
    """One row: converted users and the mean minutes of each journey leg.

    Each mean skips its own NULLs, so the legs need not add up to the total.
    Means are taken over whole microseconds, so they do not depend on the
    order rows are summed in.
    """
    summary = funnel_summary(events, stages)
    return summary.select(
        F.col("buyers").cast("long").alias("converted_users"),
        _mean_minutes("v2c").alias("avg_view_to_cart_minutes"),
        _mean_minutes("c2p").alias("avg_cart_to_purchase_minutes"),
        _mean_minutes("v2p").alias("avg_total_journey_minutes"),
    )


def revenue_funnel(events: DataFrame, stages=STAGES) -> DataFrame:
    """One row: visitors, buyers, conversion, purchase revenue and revenue per order, buyer and visitor."""
    summary = funnel_summary(events, stages)
    k = len(list(stages))
    n1, n5 = F.col("n1"), F.col(f"n{k}")
    revenue = F.col("revenue")
    return summary.select(
        n1.cast("long").alias("total_visitors"),
        n5.cast("long").alias("total_buyers"),
        rate(n5, n1).alias("conversion_rate"),
        revenue.cast("double").alias("total_revenue"),
        r2(F.try_divide(revenue, F.col("paid_orders"))).alias("avg_order_value"),
        r2(safe_divide(revenue, n5)).alias("revenue_per_buyer"),
        r2(safe_divide(revenue, n1)).alias("revenue_per_visitor"),
    )


def funnel_overview(events: DataFrame, stages=STAGES) -> DataFrame:
    """Conversion, drop-off, time to purchase and revenue in one row, from one aggregation."""
    return overview_from_summary(funnel_summary(events, stages), stages)


def overview_from_summary(summary: DataFrame, stages=STAGES) -> DataFrame:
    """The one-row funnel overview from the row of ``summarize_users``."""
    k = len(list(stages))
    n = [F.col(f"n{i}") for i in range(1, k + 1)]
    revenue = F.col("revenue")
    cols = [n[i].cast("long").alias(c) for i, c in enumerate(STAGE_COUNT_COLUMNS)]
    cols += _conversion_columns(n)
    cols += [
        F.col("buyers").cast("long").alias("converted_users"),
        _mean_minutes("v2c").alias("avg_view_to_cart_minutes"),
        _mean_minutes("c2p").alias("avg_cart_to_purchase_minutes"),
        _mean_minutes("v2p").alias("avg_total_journey_minutes"),
        n[0].cast("long").alias("total_visitors"),
        n[k - 1].cast("long").alias("total_buyers"),
        rate(n[k - 1], n[0]).alias("conversion_rate"),
        revenue.cast("double").alias("total_revenue"),
        r2(F.try_divide(revenue, F.col("paid_orders"))).alias("avg_order_value"),
        r2(safe_divide(revenue, n[k - 1])).alias("revenue_per_buyer"),
        r2(safe_divide(revenue, n[0])).alias("revenue_per_visitor"),
    ]
    for i, label in enumerate(TRANSITIONS):
        key = label.lower().replace(" ", "_")
        cols.append((n[i] - n[i + 1]).cast("long").alias(f"{key}_users_dropped"))
        cols.append(rate(n[i] - n[i + 1], n[i]).alias(f"{key}_drop_off_rate"))
    return summary.select(*cols)


def funnel_by_source(events: DataFrame, by: str = "traffic_source", user: str = "user_id") -> DataFrame:
    """Per traffic source: distinct users who viewed, carted and bought, and the rates.

    The source belongs to the event, so a user can count under several
    sources.  Every non-null source in the window gets a row, with zeros where
    it has no such users.  Users are first reduced to one row per
    (source, user), combined on the map side.
    """
    etype = F.col("event_type")
    per_user = (
        events.where(F.col(by).isNotNull())
        .groupBy(by, user)
        .agg(
            F.max(etype == VIEW).alias("_v"),
            F.max(etype == CART).alias("_c"),
            F.max(etype == PURCHASE).alias("_p"),
        )
    )
    known = F.col(user).isNotNull()
    counts = per_user.groupBy(by).agg(
        F.count_if(known & F.col("_v")).cast("long").alias("views"),
        F.count_if(known & F.col("_c")).cast("long").alias("carts"),
        F.count_if(known & F.col("_p")).cast("long").alias("purchases"),
    )
    return _source_rates(counts, by)


def credit_session_source(window: DataFrame, events: DataFrame) -> DataFrame:
    """What happened in ``window``, each session under the source of its first event in ``events``.

    Rows (user_id, event_type, traffic_source), repeats left out.  The first
    event is the earliest by ``event_date``, then by ``event_id``, whatever its
    type.  Events without a session and sessions whose first event has no
    source are left out.
    """
    first = F.min(F.struct("event_date", "event_id", "traffic_source"))["traffic_source"]
    sessions = (
        events.where(F.col("session_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("session_id")
        .agg(first.alias("traffic_source"))
        .where(F.col("traffic_source").isNotNull())
    )
    happened = window.select("session_id", "user_id", "event_type").distinct()
    return happened.join(sessions, "session_id").drop("session_id")


def _source_rates(counts: DataFrame, by: str) -> DataFrame:
    v, c, p = F.col("views"), F.col("carts"), F.col("purchases")
    return counts.select(
        by, v, c, p,
        rate(c, v).alias("cart_conversion_rate"),
        rate(p, v).alias("purchase_conversion_rate"),
        rate(p, c).alias("cart_to_purchase_rate"),
    ).orderBy(F.desc("purchases"), F.asc(by))


def revenue_by_source(events: DataFrame, by: str = "traffic_source") -> DataFrame:
    """Purchase revenue per source, largest first, with its share to one decimal.

    The share's total covers the listed sources only; purchases without a
    source are left out of both.
    """
    per_source = (
        events.where((F.col("event_type") == PURCHASE) & F.col(by).isNotNull())
        .groupBy(by)
        .agg(sum_or_zero("amount").alias("_revenue"))
    )
    return _source_shares(per_source, by)


def _source_shares(per_source: DataFrame, by: str) -> DataFrame:
    shared = share_of_total(per_source, "_revenue", "revenue_share", digits=1)
    return shared.select(
        by, F.col("_revenue").cast("double").alias("revenue"), "revenue_share"
    ).orderBy(F.desc("revenue"), F.asc(by))


def stage_day_sketches(events: DataFrame, stages=STAGES, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of users per (event day, stage): ``event_day``, ``event_type``, ``sketch``.

    Sketches of the same size merge without loss, so a table of daily
    sketches, appended once per day, answers distinct-user questions over any
    range of whole days without reading the events again.
    """
    return (
        events.where(
            F.col("event_date").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isin(list(stages))
        )
        .groupBy(F.to_date("event_date").alias("event_day"), "event_type")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )


def approx_stage_counts(sketches: DataFrame, stages=STAGES) -> DataFrame:
    """One row of estimated distinct users per stage from (event_type, sketch) rows."""
    per_stage = sketches.groupBy("event_type").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("_users")
    )
    return per_stage.agg(
        *[
            F.coalesce(F.max(F.when(F.col("event_type") == s, F.col("_users"))), F.lit(0))
            .cast("double")
            .alias(c)
            for s, c in zip(stages, STAGE_COUNT_COLUMNS)
        ]
    )


def approx_funnel_stages(
    events: DataFrame, stages=STAGES, lg_config_k: int = 14, day_sketches: DataFrame | None = None,
    days: int = 30, anchor: dt.datetime | None = None,
) -> DataFrame:
    """Estimated distinct users per stage over the trailing window, from HyperLogLog sketches.

    Relative standard error about ``1.04 / sqrt(2**lg_config_k)``, 0.8% at the
    default; sketches merge on the map side, so no user list is ever shuffled,
    and repeated rows cannot change them.  The window's whole days can come
    from ``day_sketches`` (a stored ``stage_day_sketches`` table), so only the
    partial first day is read from the events; without it every day is
    sketched from ``events``.
    """
    if anchor is None:
        anchor = latest_instant(events)
    if anchor is None:
        return approx_stage_counts(stage_day_sketches(events.where(F.lit(False)), stages, lg_config_k), stages)
    start = anchor - dt.timedelta(days=days)
    first_full_day = start.date() + dt.timedelta(days=1)
    t = F.col("event_date")
    partial = events.where((t >= ntz_literal(start)) & (t < ntz_literal(first_full_day)))
    if day_sketches is None:
        day_sketches = stage_day_sketches(events.where(t >= ntz_literal(first_full_day)), stages, lg_config_k)
    else:
        day_sketches = day_sketches.where(F.col("event_day") >= F.lit(first_full_day.isoformat()).cast("date"))
    combined = stage_day_sketches(partial, stages, lg_config_k).unionByName(day_sketches)
    return approx_stage_counts(combined.select("event_type", "sketch"), stages)


def monthly_funnel_stages(events: DataFrame, stages=STAGES, user: str = "user_id") -> DataFrame:
    """Distinct users per stage for every calendar month of ``event_date``.

    Rows ``month``, ``stage1_views`` .. ``stage5_purchase`` and
    ``overall_conversion_rate``.  Users are first reduced to one row per
    (month, user) with a flag per stage, combined on the map side.
    """
    etype = F.col("event_type")
    per_user = (
        events.where(F.col("event_date").isNotNull() & F.col(user).isNotNull() & etype.isin(list(stages)))
        .groupBy(F.trunc(F.to_date("event_date"), "month").alias("month"), user)
        .agg(*[F.max(etype == s).alias(f"_s{i}") for i, s in enumerate(stages)])
    )
    counts = per_user.groupBy("month").agg(
        *[F.count_if(F.col(f"_s{i}")).cast("long").alias(c) for i, c in enumerate(STAGE_COUNT_COLUMNS)]
    )
    return counts.withColumn(
        "overall_conversion_rate", rate(F.col(STAGE_COUNT_COLUMNS[-1]), F.col(STAGE_COUNT_COLUMNS[0]))
    ).orderBy("month")
