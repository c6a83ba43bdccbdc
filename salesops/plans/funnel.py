"""Funnel jobs over a data folder holding ``user_events``.

Every report works on the 30 days ending at the log's latest event.  The
event log is read with its declared schema; the window bound becomes a
literal filter in the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.temporal import month_start
from salesops.operators import funnel as ops
from salesops.operators import journeys
from salesops.operators.reshape import metrics_long
from salesops.sources import tables
from salesops.sources.csv import read_csv_table
from salesops.sources.event_log import EventLog
from salesops.sources.periods import read_periods, write_periods
from salesops.sources.schemas import USER_EVENTS
from salesops.sources.workspace import finish_run, job_dir, start_run

WINDOW_DAYS = 30


def _window(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trailing_window(tables.user_events(spark, data_dir), days=WINDOW_DAYS)


def trailing_30_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log cut to the 30 days ending at its latest event."""
    return _window(spark, data_dir)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users reaching each funnel stage in the window."""
    return ops.funnel_stages(_window(spark, data_dir))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts with stage-to-stage and overall conversion rates."""
    return ops.funnel_conversion(_window(spark, data_dir))


def funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, purchases and rates per traffic source."""
    return ops.funnel_by_source(_window(spark, data_dir))


def funnel_by_session_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, purchases and rates per source, each session under the source that started it."""
    credited = ops.credit_session_source(_window(spark, data_dir), tables.user_events(spark, data_dir))
    return ops.funnel_by_source(credited)


def user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's first view, cart and purchase times and the minutes between."""
    return ops.user_journeys(_window(spark, data_dir))


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes of the buyers' journey legs."""
    return ops.time_to_conversion(_window(spark, data_dir))


def funnel_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users lost between adjacent stages, and the rate."""
    return ops.funnel_drop_off(_window(spark, data_dir))


def revenue_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, buyers, conversion and revenue per order, buyer and visitor."""
    return ops.revenue_funnel(_window(spark, data_dir))


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per traffic source with each source's share."""
    return ops.revenue_by_source(_window(spark, data_dir))


def funnel_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion record as (metric, value) rows, the series behind the charts."""
    return metrics_long(ops.funnel_conversion(_window(spark, data_dir)))


def approx_funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct users per stage over the 30-day window (relative standard error about 0.8%).

    Whole days are sketched per (day, stage) and merged; only the window's
    partial first day is sketched from the events row by row.
    """
    return ops.approx_funnel_stages(tables.user_events(spark, data_dir), days=WINDOW_DAYS)


def monthly_funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per funnel stage for every month of the event log."""
    return ops.monthly_funnel_stages(tables.user_events(spark, data_dir))


def stored_stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per day and funnel stage; from the stored ones, users of each day and its 30 days.

    The 30 days end with the day.  A rerun replaces only the days in its input.
    """
    root = job_dir(spark, "stage_users_by_day", data_dir)
    known = tables.user_events(spark, data_dir).where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
    write_periods(ops.stage_day_sketches(known), "event_day", root)
    stored = read_periods(spark, "event_day", root, "event_day date, event_type string, sketch binary")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(29))).alias("ahead")
    later = stored.select("event_day", "event_type", "sketch", ahead)
    windows = later.groupBy(F.date_add("event_day", F.col("ahead")).alias("event_day"), "event_type").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("users_30_days")
    )
    days = stored.select("event_day", "event_type", F.hll_sketch_estimate("sketch").cast("double").alias("day_users"))
    return days.join(windows, ["event_day", "event_type"])


def event_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the events, as delivered month by month, into a log stored by event day; return that log."""
    events = tables.user_events(spark, data_dir)
    log = EventLog(spark, job_dir(spark, "event_log", data_dir))
    received = month_start("received_at")
    for row in events.select(received.alias("month")).distinct().orderBy("month").collect():
        log.merge(events.where(received == F.lit(row.month)))
    return log.read()


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who take the stages in order, each within a day of the one before, and where they stop."""
    return journeys.users_in_order(_window(spark, data_dir))


def source_revenue_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue credited to every source on the buyers' way, by the purchases lost without it."""
    return journeys.source_revenue_credit(_window(spark, data_dir))


def run_stage_day_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write the per-(day, stage) user sketches of the whole event log as a new published run.

    ``ops.approx_funnel_stages(events, day_sketches=spark.read.parquet(path))``
    then reads only the window's partial first day from the events.
    """
    run = start_run(spark, "stage_day_sketches", data_dir, out_dir)
    path = run.table("sketches")
    ops.stage_day_sketches(tables.user_events(spark, data_dir)).write.partitionBy("event_day").parquet(path)
    finish_run(spark, run)
    return path


def run_funnel_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, events: DataFrame | None = None
) -> dict[str, str]:
    """The whole funnel analysis: tables per source, drop-off, revenue by source, metrics.

    Tables go to a new run folder under ``out_dir`` (default: the job's
    shared folder), published once all are written.  The log is the Parquet table of ``data_dir`` read with its declared
    schema, or ``events`` when given (for example from ``read_event_log_csv``,
    which fails on unreadable event times).  The one-row overview is computed
    once and cached (it is a single row); the drop-off table and the long
    metric table are both derived from it.  The events are shuffled once,
    into a per-(user, source) table written beside the reports; every report
    is derived from that table.
    """
    run = start_run(spark, "funnel_report", data_dir, out_dir)
    log = events if events is not None else tables.user_events(spark, data_dir)
    window = ops.trailing_window(log, days=WINDOW_DAYS)
    paths = {
        "user_sources": run.table("user_source_stages"),
        "by_source": run.table("funnel_by_source"),
        "drop_off": run.table("funnel_drop_off"),
        "revenue_by_source": run.table("revenue_by_source"),
        "metrics": run.table("funnel_metrics"),
    }
    # One shuffle of the events: every table below derives from this written aggregate.
    ops.user_source_stage_times(window).write.parquet(paths["user_sources"])
    per_user_source = spark.read.parquet(paths["user_sources"])
    ops.by_source_from(per_user_source).write.parquet(paths["by_source"])
    ops.revenue_by_source_from(per_user_source).write.parquet(paths["revenue_by_source"])
    summary = ops.summarize_users(ops.users_from_sources(per_user_source))
    overview = ops.overview_from_summary(summary).cache()
    try:
        ops.drop_off_from_counts(overview).write.parquet(paths["drop_off"])
        metrics_long(overview).write.parquet(paths["metrics"])
    finally:
        overview.unpersist()
    finish_run(spark, run)
    return paths


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the funnel analysis and return its metric table."""
    paths = run_funnel_report(spark, data_dir)
    return spark.read.parquet(paths["metrics"])


def read_event_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The event log from headed CSV with the declared schema; bad event times fail."""
    return read_csv_table(spark, path, USER_EVENTS)


# Reference SQL (DuckDB) of the queries above, over views named like the tables.

_WINDOW_SQL = """
w AS (
  SELECT * FROM user_events
  WHERE event_date >= (SELECT max(event_date) FROM user_events) - INTERVAL 30 DAY)
"""

TRAILING_30_DAY_EVENTS_SQL = "WITH " + _WINDOW_SQL + "SELECT * FROM w"

_STAGE_COUNTS_SQL = (
    "WITH "
    + _WINDOW_SQL
    + """, n AS (
  SELECT CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS n1,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS n2,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'checkout_start') AS BIGINT) AS n3,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'payment_info') AS BIGINT) AS n4,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS n5
  FROM w)
"""
)

FUNNEL_STAGES_SQL = (
    _STAGE_COUNTS_SQL
    + """SELECT n1 AS stage1_views, n2 AS stage2_cart, n3 AS stage3_checkout,
       n4 AS stage4_payment, n5 AS stage5_purchase FROM n"""
)


def _rate_sql(a: str, b: str, digits: int = 2) -> str:
    scale = 10**digits
    return f"round_even(CAST({a} AS DOUBLE) / nullif({b}, 0) * 100 * {scale}, 0) / {scale}"


FUNNEL_CONVERSION_SQL = (
    _STAGE_COUNTS_SQL
    + f"""SELECT n1 AS stage1_views, n2 AS stage2_cart, n3 AS stage3_checkout,
       n4 AS stage4_payment, n5 AS stage5_purchase,
       {_rate_sql('n2', 'n1')} AS view_to_cart_rate,
       {_rate_sql('n3', 'n2')} AS cart_to_checkout_rate,
       {_rate_sql('n4', 'n3')} AS checkout_to_payment_rate,
       {_rate_sql('n5', 'n4')} AS payment_to_purchase_rate,
       {_rate_sql('n5', 'n1')} AS overall_conversion_rate
FROM n"""
)

FUNNEL_DROP_OFF_SQL = (
    _STAGE_COUNTS_SQL
    + f"""SELECT * FROM (
  SELECT 'View to Cart' AS stage_transition, n1 - n2 AS users_dropped, {_rate_sql('n1 - n2', 'n1')} AS drop_off_rate FROM n
  UNION ALL SELECT 'Cart to Checkout', n2 - n3, {_rate_sql('n2 - n3', 'n2')} FROM n
  UNION ALL SELECT 'Checkout to Payment', n3 - n4, {_rate_sql('n3 - n4', 'n3')} FROM n
  UNION ALL SELECT 'Payment to Purchase', n4 - n5, {_rate_sql('n4 - n5', 'n4')} FROM n)"""
)

FUNNEL_BY_SOURCE_SQL = (
    "WITH "
    + _WINDOW_SQL
    + f""", c AS (
  SELECT traffic_source,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS views,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS carts,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
  FROM w WHERE traffic_source IS NOT NULL GROUP BY traffic_source)
SELECT traffic_source, views, carts, purchases,
       {_rate_sql('carts', 'views')} AS cart_conversion_rate,
       {_rate_sql('purchases', 'views')} AS purchase_conversion_rate,
       {_rate_sql('purchases', 'carts')} AS cart_to_purchase_rate
FROM c ORDER BY purchases DESC, traffic_source"""
)

USER_JOURNEYS_SQL = (
    "WITH "
    + _WINDOW_SQL
    + """, u AS (
  SELECT user_id,
         min(event_date) FILTER (WHERE event_type = 'page_view') AS view_time,
         min(event_date) FILTER (WHERE event_type = 'add_to_cart') AS cart_time,
         min(event_date) FILTER (WHERE event_type = 'purchase') AS purchase_time
  FROM w WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, view_time, cart_time, purchase_time,
       date_diff('microsecond', view_time, cart_time) / 60000000.0 AS view_to_cart_minutes,
       date_diff('microsecond', cart_time, purchase_time) / 60000000.0 AS cart_to_purchase_minutes,
       date_diff('microsecond', view_time, purchase_time) / 60000000.0 AS total_journey_minutes
FROM u WHERE purchase_time IS NOT NULL"""
)

TIME_TO_CONVERSION_SQL = f"""
WITH j AS ({USER_JOURNEYS_SQL})
SELECT CAST(count(*) AS BIGINT) AS converted_users,
       round_even(avg(view_to_cart_minutes) * 100, 0) / 100 AS avg_view_to_cart_minutes,
       round_even(avg(cart_to_purchase_minutes) * 100, 0) / 100 AS avg_cart_to_purchase_minutes,
       round_even(avg(total_journey_minutes) * 100, 0) / 100 AS avg_total_journey_minutes
FROM j
"""

REVENUE_FUNNEL_SQL = (
    _STAGE_COUNTS_SQL
    + f""", p AS (
  SELECT coalesce(sum(amount), 0) AS revenue, count(amount) AS paid
  FROM w WHERE event_type = 'purchase')
SELECT n1 AS total_visitors, n5 AS total_buyers,
       {_rate_sql('n5', 'n1')} AS conversion_rate,
       CAST(revenue AS DOUBLE) AS total_revenue,
       round_even(CAST(revenue AS DOUBLE) / nullif(paid, 0) * 100, 0) / 100 AS avg_order_value,
       round_even(CAST(revenue AS DOUBLE) / nullif(n5, 0) * 100, 0) / 100 AS revenue_per_buyer,
       round_even(CAST(revenue AS DOUBLE) / nullif(n1, 0) * 100, 0) / 100 AS revenue_per_visitor
FROM n, p"""
)

REVENUE_BY_SOURCE_SQL = (
    "WITH "
    + _WINDOW_SQL
    + """, r AS (
  SELECT traffic_source, coalesce(sum(amount), 0) AS revenue
  FROM w WHERE event_type = 'purchase' AND traffic_source IS NOT NULL GROUP BY traffic_source)
SELECT traffic_source, CAST(revenue AS DOUBLE) AS revenue,
       round_even(CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (), 0) * 100 * 10, 0) / 10 AS revenue_share
FROM r ORDER BY revenue DESC, traffic_source"""
)

FUNNEL_METRICS_LONG_SQL = f"""
WITH c AS ({FUNNEL_CONVERSION_SQL})
, w AS (SELECT CAST(stage1_views AS DOUBLE) AS stage1_views, CAST(stage2_cart AS DOUBLE) AS stage2_cart,
                CAST(stage3_checkout AS DOUBLE) AS stage3_checkout, CAST(stage4_payment AS DOUBLE) AS stage4_payment,
                CAST(stage5_purchase AS DOUBLE) AS stage5_purchase, view_to_cart_rate, cart_to_checkout_rate,
                checkout_to_payment_rate, payment_to_purchase_rate, overall_conversion_rate FROM c)
SELECT metric, value FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN (stage1_views, stage2_cart, stage3_checkout,
  stage4_payment, stage5_purchase, view_to_cart_rate, cart_to_checkout_rate, checkout_to_payment_rate,
  payment_to_purchase_rate, overall_conversion_rate))
"""

MONTHLY_FUNNEL_STAGES_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS stage1_views,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS stage2_cart,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'checkout_start') AS BIGINT) AS stage3_checkout,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'payment_info') AS BIGINT) AS stage4_payment,
         CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS stage5_purchase
  FROM user_events
  WHERE event_date IS NOT NULL AND user_id IS NOT NULL
    AND event_type IN ('page_view', 'add_to_cart', 'checkout_start', 'payment_info', 'purchase')
  GROUP BY 1)
SELECT *, {_rate_sql('stage5_purchase', 'stage1_views')} AS overall_conversion_rate FROM m
"""

FUNNEL_BY_SESSION_SOURCE_SQL = """
WITH s AS (
  SELECT session_id, traffic_source FROM user_events
  WHERE session_id IS NOT NULL AND event_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_date, event_id) = 1),
w AS (
  SELECT s.traffic_source, e.user_id, e.event_type FROM user_events e JOIN s USING (session_id)
  WHERE s.traffic_source IS NOT NULL
    AND e.event_date >= (SELECT max(event_date) FROM user_events) - INTERVAL 30 DAY),
c AS (
  SELECT traffic_source, count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS views,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS carts,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM w GROUP BY traffic_source)
SELECT *, round_even(carts / nullif(views, 0) * 100, 2) AS cart_conversion_rate,
       round_even(purchases / nullif(views, 0) * 100, 2) AS purchase_conversion_rate,
       round_even(purchases / nullif(carts, 0) * 100, 2) AS cart_to_purchase_rate
FROM c
"""

EVENT_LOG_BY_DAY_SQL = """
SELECT *, CAST(event_date AS DATE) AS event_day FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
"""

_STAGE_AFTER_SQL = """
{new} AS (SELECT DISTINCT b.user_id, b.event_date FROM e b JOIN {old} a ON a.user_id = b.user_id AND b.event_type = '{stage}'
  AND b.event_date BETWEEN a.event_date AND a.event_date + INTERVAL 24 HOUR),
"""

ORDERED_FUNNEL_SQL = (
    "WITH " + _WINDOW_SQL + """,
e AS (SELECT DISTINCT user_id, event_type, event_date FROM w WHERE user_id IS NOT NULL),
s1 AS (SELECT user_id, event_date FROM e WHERE event_type = 'page_view'),
"""
    + "".join(_STAGE_AFTER_SQL.format(old=f"s{i}", new=f"s{i + 1}", stage=s) for i, s in enumerate(ops.STAGES) if i)
    + "n AS ("
    + " UNION ALL ".join(f"SELECT {i} AS stage_number, '{s}' AS stage, count(DISTINCT user_id) AS users FROM s{i}" for i, s in enumerate(ops.STAGES, 1))
    + """)
SELECT *, users / nullif(lag(users) OVER (ORDER BY stage_number), 0) * 100 AS step_rate,
       users / nullif(first(users) OVER (ORDER BY stage_number), 0) * 100 AS overall_rate FROM n
"""
)
