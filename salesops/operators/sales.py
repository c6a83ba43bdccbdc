"""Monthly sales performance: KPIs, growth, regions, reps, categories, trend.

Periods are calendar months.  The current month ``m`` is the month of the
latest sale (it may be partial); ``previous`` is the month before and
``last_year`` the same month a year earlier.  The bounds are computed once
on the driver from a one-column aggregate and then used as literals, so every
report's filter reaches the Parquet scan and only three months are read.

Money is summed as DECIMAL, exact to the cent whatever the order of the
rows, and turned into doubles only for output.  Reports that compare two
periods read both in one scan and split them with conditional aggregates
instead of joining two aggregates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesops.functions.numeric import growth, money, pct, r2, ratio, sum_or_zero
from salesops.functions.temporal import add_months_to_date, month_start, ntz_literal
from salesops.operators.reshape import pct_of_total, rank_by

CURRENT, PREVIOUS, LAST_YEAR = "current", "previous", "last_year"


@dataclass(frozen=True)
class Periods:
    """Month starts of the three compared periods."""

    current: dt.date
    current_end: dt.date | None
    previous: dt.date
    last_year: dt.date
    last_year_end: dt.date


def latest_month(sales: DataFrame, ts: str = "sale_date") -> dt.date | None:
    """First day of the month of the latest ``ts`` (a driver-side scalar)."""
    latest = sales.agg(F.max(ts).alias("m")).first()["m"]
    return None if latest is None else dt.date(latest.year, latest.month, 1)


def periods_for(month: dt.date, bounded: bool = False) -> Periods:
    """Periods around ``month``; ``bounded`` also ends the current one a month later."""
    m = dt.date(month.year, month.month, 1)
    return Periods(
        current=m,
        current_end=add_months_to_date(m, 1) if bounded else None,
        previous=add_months_to_date(m, -1),
        last_year=add_months_to_date(m, -12),
        last_year_end=add_months_to_date(m, -11),
    )


def resolve_periods(sales: DataFrame, month: dt.date | None = None, ts: str = "sale_date") -> Periods | None:
    """Periods of an explicit ``month`` (bounded), or of the data's latest month."""
    if month is not None:
        return periods_for(month, bounded=True)
    latest = latest_month(sales, ts)
    return None if latest is None else periods_for(latest)


def period_label(p: Periods, ts: str = "sale_date") -> F.Column:
    """``current``, ``previous``, ``last_year`` or NULL for a timestamp column."""
    t = F.col(ts)
    current = t >= ntz_literal(p.current)
    if p.current_end is not None:
        current = current & (t < ntz_literal(p.current_end))
    previous = (t >= ntz_literal(p.previous)) & (t < ntz_literal(p.current))
    last_year = (t >= ntz_literal(p.last_year)) & (t < ntz_literal(p.last_year_end))
    return (
        F.when(current, F.lit(CURRENT))
        .when(previous, F.lit(PREVIOUS))
        .when(last_year, F.lit(LAST_YEAR))
    )


def _in_periods(p: Periods, wanted, ts: str = "sale_date") -> F.Column:
    t = F.col(ts)
    ranges = {
        CURRENT: (p.current, p.current_end),
        PREVIOUS: (p.previous, p.current),
        LAST_YEAR: (p.last_year, p.last_year_end),
    }
    cond = F.lit(False)
    for name in wanted:
        lo, hi = ranges[name]
        part = t >= ntz_literal(lo)
        if hi is not None:
            part = part & (t < ntz_literal(hi))
        cond = cond | part
    return cond


def label_periods(
    sales: DataFrame, month: dt.date | None = None, periods=(CURRENT, PREVIOUS, LAST_YEAR),
    ts: str = "sale_date",
) -> DataFrame:
    """Rows of the wanted periods with their ``period`` label; other rows drop.

    The range filter is made of literals, so it is pushed into the scan.
    """
    p = resolve_periods(sales, month, ts)
    if p is None:
        return sales.where(F.lit(False)).withColumn("period", F.lit(None).cast("string"))
    return sales.where(_in_periods(p, periods, ts)).withColumn("period", period_label(p, ts))


def current_month(sales: DataFrame, month: dt.date | None = None, ts: str = "sale_date") -> DataFrame:
    """Rows of the current month only."""
    return label_periods(sales, month, (CURRENT,), ts).drop("period")


def core_metrics(current: DataFrame) -> DataFrame:
    """One row of monthly KPIs over the given (current-month) rows."""
    agg = current.agg(
        F.count(F.lit(1)).alias("total_orders"),
        sum_or_zero("amount").alias("_revenue"),
        sum_or_zero("cost").alias("_cost"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("sales_rep").alias("active_reps"),
    )
    revenue, cost = F.col("_revenue"), F.col("_cost")
    return agg.select(
        F.col("total_orders").cast("long"),
        money(revenue).alias("total_revenue"),
        money(cost).alias("total_cost"),
        money(revenue - cost).alias("gross_profit"),
        F.col("unique_customers").cast("long"),
        F.col("active_reps").cast("long"),
        pct(revenue - cost, revenue).alias("gross_margin_pct"),
        ratio(revenue, F.col("total_orders")).alias("avg_order_value"),
        ratio(revenue, F.col("unique_customers")).alias("revenue_per_customer"),
    )


def monthly_core_metrics_history(sales: DataFrame) -> DataFrame:
    """The core KPIs of every calendar month with a sale, one row per month.

    Order lines are first summed per month, customer and rep, so the distinct
    counts work on those sums and not on every line.
    """
    summed = sales.groupBy(month_start("sale_date").alias("month"), "customer_id", "sales_rep").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("amount"), F.sum("cost").alias("cost")
    )
    agg = summed.groupBy("month").agg(
        F.sum("_orders").alias("total_orders"),
        sum_or_zero("amount").alias("_revenue"),
        sum_or_zero("cost").alias("_cost"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("sales_rep").alias("active_reps"),
    )
    revenue, cost = F.col("_revenue"), F.col("_cost")
    return agg.select(
        "month",
        F.col("total_orders").cast("long"),
        money(revenue).alias("total_revenue"),
        money(cost).alias("total_cost"),
        money(revenue - cost).alias("gross_profit"),
        F.col("unique_customers").cast("long"),
        F.col("active_reps").cast("long"),
        pct(revenue - cost, revenue).alias("gross_margin_pct"),
        ratio(revenue, F.col("total_orders")).alias("avg_order_value"),
        ratio(revenue, F.col("unique_customers")).alias("revenue_per_customer"),
    ).orderBy("month")


def growth_metrics(labelled: DataFrame) -> DataFrame:
    """One row comparing the current month with last month and last year.

    One conditional aggregate over the labelled rows; an empty period counts
    0 and its growth is NULL.
    """
    period = F.col("period")

    def when_in(name, value):
        return F.when(period == name, value)

    agg = labelled.agg(
        sum_or_zero(when_in(CURRENT, F.col("amount"))).alias("_cur"),
        sum_or_zero(when_in(PREVIOUS, F.col("amount"))).alias("_prev"),
        sum_or_zero(when_in(LAST_YEAR, F.col("amount"))).alias("_ly"),
        F.count_if(period == CURRENT).alias("current_orders"),
        F.count_if(period == PREVIOUS).alias("previous_orders"),
        F.count_distinct(when_in(CURRENT, F.col("customer_id"))).alias("current_customers"),
        F.count_distinct(when_in(PREVIOUS, F.col("customer_id"))).alias("previous_customers"),
    )
    cur, prev, ly = F.col("_cur"), F.col("_prev"), F.col("_ly")
    co, po = F.col("current_orders"), F.col("previous_orders")
    cc, pc = F.col("current_customers"), F.col("previous_customers")
    return agg.select(
        money(cur).alias("current_revenue"),
        money(prev).alias("previous_month_revenue"),
        money(ly).alias("last_year_revenue"),
        co.cast("long").alias("current_orders"),
        po.cast("long").alias("previous_orders"),
        cc.cast("long").alias("current_customers"),
        pc.cast("long").alias("previous_customers"),
        growth(cur, prev).alias("mom_revenue_growth"),
        growth(cur, ly).alias("yoy_revenue_growth"),
        growth(co, po).alias("mom_order_growth"),
        growth(cc, pc).alias("mom_customer_growth"),
    )


def regional_performance(labelled: DataFrame, key: str = "region") -> DataFrame:
    """Per region of the current month: revenue, cost, orders, customers, margin, share, growth.

    Current and previous month are aggregated together in one pass; a region
    seen only last month is dropped, and one with no sale last month has
    NULL ``previous_revenue`` and growth.
    """
    period = F.col("period")
    cur, prev = period == CURRENT, period == PREVIOUS
    agg = (
        labelled.where(F.col(key).isNotNull() & (cur | prev))
        .groupBy(key)
        .agg(
            sum_or_zero(F.when(cur, F.col("amount"))).alias("_rev"),
            sum_or_zero(F.when(cur, F.col("cost"))).alias("_cost"),
            F.count(F.when(cur, F.col("sale_id"))).alias("total_orders"),
            F.count_distinct(F.when(cur, F.col("customer_id"))).alias("total_customers"),
            F.count_if(cur).alias("_cur_rows"),
            F.count_if(prev).alias("_prev_rows"),
            sum_or_zero(F.when(prev, F.col("amount"))).alias("_prev_rev"),
        )
        .where(F.col("_cur_rows") > 0)
    )
    rev, cost = F.col("_rev"), F.col("_cost")
    prev_rev = F.when(F.col("_prev_rows") > 0, F.col("_prev_rev"))
    out = agg.select(
        key,
        money(rev).alias("total_revenue"),
        money(cost).alias("total_cost"),
        F.col("total_orders").cast("long"),
        F.col("total_customers").cast("long"),
        money(prev_rev).alias("previous_revenue"),
        pct(rev - cost, rev).alias("margin_pct"),
        ratio(rev, F.col("total_orders")).alias("avg_order_value"),
        growth(rev, prev_rev).alias("mom_growth"),
        rev.alias("_rev"),
    )
    out = pct_of_total(out, "_rev", "revenue_share")
    return out.select(
        key, "total_revenue", "total_cost", "total_orders", "total_customers",
        "previous_revenue", "margin_pct", "avg_order_value", "revenue_share", "mom_growth",
    ).orderBy(F.desc("total_revenue"), F.asc(key))


def with_previous_period(
    current_agg: DataFrame, previous_rows: DataFrame, key: str, value: str = "total_revenue"
) -> DataFrame:
    """Add last period's ``previous_revenue`` and ``mom_growth`` to a per-key aggregate.

    ``previous_rows`` are raw rows of the previous period; they are summed per
    key before the join, so only one row per key crosses the join.  Keys new
    this period get NULL for both; keys seen only last period do not appear.
    The reports in this module fold both periods into one aggregation
    instead; this is the general form for an aggregate computed elsewhere.
    """
    previous = (
        previous_rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(sum_or_zero("amount").alias("_prev"))
    )
    joined = current_agg.join(previous, key, "left")
    return joined.withColumn("previous_revenue", money("_prev")).withColumn(
        "mom_growth", growth(F.col(value), F.col("_prev"))
    ).drop("_prev")


def rep_performance(current: DataFrame, key: str = "sales_rep") -> DataFrame:
    """Per rep of the current month: deals, revenue, cost, customers, margin, ratios, rank.

    ``revenue_rank`` ranks exact decimal revenue, so equal totals always tie.
    """
    agg = current.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count("sale_id").alias("deals_closed"),
        sum_or_zero("amount").alias("_rev"),
        sum_or_zero("cost").alias("_cost"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    rev, cost = F.col("_rev"), F.col("_cost")
    deals, customers = F.col("deals_closed"), F.col("unique_customers")
    ranked = rank_by(agg, "_rev", "revenue_rank")
    return ranked.select(
        key,
        deals.cast("long").alias("deals_closed"),
        money(rev).alias("total_revenue"),
        money(cost).alias("total_cost"),
        customers.cast("long").alias("unique_customers"),
        pct(rev - cost, rev).alias("margin_pct"),
        ratio(rev, deals).alias("avg_deal_size"),
        ratio(deals, customers).alias("deals_per_customer"),
        "revenue_rank",
    )


def top_reps(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` reps with most revenue (ties broken by name), without ``total_cost``.

    The rank is computed over all reps before the cut; the cut is a top-k
    (``TakeOrderedAndProject``), not a full sort.
    """
    return (
        rep_performance(current)
        .orderBy(F.desc("total_revenue"), F.asc("sales_rep"))
        .limit(n)
        .drop("total_cost")
    )


def rep_revenue_share(current: DataFrame, key: str = "sales_rep") -> DataFrame:
    """Each rep's revenue and percentage of the listed reps' total."""
    agg = current.where(F.col(key).isNotNull()).groupBy(key).agg(sum_or_zero("amount").alias("_rev"))
    shared = pct_of_total(agg, "_rev", "revenue_share")
    return shared.select(key, money("_rev").alias("total_revenue"), "revenue_share")


def rep_month_over_month(labelled: DataFrame, key: str = "sales_rep") -> DataFrame:
    """Each current-month rep's revenue beside last month's and the growth."""
    period = F.col("period")
    cur, prev = period == CURRENT, period == PREVIOUS
    agg = (
        labelled.where(F.col(key).isNotNull() & (cur | prev))
        .groupBy(key)
        .agg(
            sum_or_zero(F.when(cur, F.col("amount"))).alias("_rev"),
            F.count_if(cur).alias("_cur_rows"),
            F.count_if(prev).alias("_prev_rows"),
            sum_or_zero(F.when(prev, F.col("amount"))).alias("_prev_rev"),
        )
        .where(F.col("_cur_rows") > 0)
    )
    prev_rev = F.when(F.col("_prev_rows") > 0, F.col("_prev_rev"))
    return agg.select(
        key,
        money("_rev").alias("total_revenue"),
        money(prev_rev).alias("previous_revenue"),
        growth(F.col("_rev"), prev_rev).alias("mom_growth"),
    )


def attach_category(sales: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Each sale paired with every catalog row of its ``product_id``, taking ``category``.

    A product listed twice yields two rows; with ``how='left'`` a sale whose
    product is NULL or unknown keeps one row with NULL category.  The planner
    broadcasts the catalog only while its measured size is under the
    broadcast threshold, and adaptive execution re-plans from runtime sizes.
    """
    dim = catalog.select("product_id", "category")
    return sales.join(dim, "product_id", how).select(*sales.columns, "category")


def _category_rollup(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current sales pre-aggregated per (product, customer), joined to categories.

    The pre-aggregation shrinks the join input from order lines to distinct
    buyer-product pairs; summing its parts per category afterwards is exact.
    """
    per_pair = current.groupBy("product_id", "customer_id").agg(
        F.count("sale_id").alias("_units"),
        sum_or_zero("amount").alias("_rev"),
        sum_or_zero("cost").alias("_cost"),
    )
    dim = catalog.where(F.col("category").isNotNull()).select("product_id", "category")
    return per_pair.join(dim, "product_id", "inner")


def category_performance(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per category: units, revenue, cost, customers, margin, unit price, share of revenue.

    Unmatched sales and NULL categories drop out; a product listed under two
    categories counts in both.
    """
    agg = _category_rollup(current, catalog).groupBy("category").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).alias("units_sold"),
        sum_or_zero("_rev").alias("_rev"),
        sum_or_zero("_cost").alias("_cost"),
        F.count_distinct("customer_id").alias("customers"),
    )
    rev, cost, units = F.col("_rev"), F.col("_cost"), F.col("units_sold")
    out = agg.select(
        "category",
        units.cast("long").alias("units_sold"),
        money(rev).alias("revenue"),
        money(cost).alias("cost"),
        F.col("customers").cast("long"),
        pct(rev - cost, rev).alias("margin_pct"),
        ratio(rev, units).alias("avg_unit_price"),
        rev.alias("_rev"),
    )
    out = pct_of_total(out, "_rev", "revenue_contribution")
    return out.drop("_rev").orderBy(F.desc("revenue"), F.asc("category"))


def category_revenue_rank(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Categories by current revenue, ties sharing the best place."""
    agg = _category_rollup(current, catalog).groupBy("category").agg(sum_or_zero("_rev").alias("_rev"))
    ranked = rank_by(agg, "_rev", "revenue_rank")
    return ranked.select("category", money("_rev").alias("revenue"), "revenue_rank")


def executive_summary(current: DataFrame) -> DataFrame:
    """One row summarising the current month, per customer and per active day.

    The daily means divide by the number of calendar dates that had a sale.
    """
    agg = current.agg(
        sum_or_zero("amount").alias("_rev"),
        sum_or_zero("cost").alias("_cost"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count("amount").alias("_amounts"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct(F.to_date("sale_date")).alias("_days"),
    )
    rev, cost = F.col("_rev"), F.col("_cost")
    orders, customers, days = F.col("total_orders"), F.col("total_customers"), F.col("_days")
    return agg.select(
        r2(rev).alias("total_revenue"),
        r2(rev - cost).alias("gross_profit"),
        pct(rev - cost, rev).alias("gross_margin_pct"),
        orders.cast("long").alias("total_orders"),
        ratio(rev, F.col("_amounts")).alias("avg_order_value"),
        customers.cast("long").alias("total_customers"),
        ratio(rev, customers).alias("customer_lifetime_value"),
        ratio(orders, customers).alias("orders_per_customer"),
        ratio(rev, days).alias("avg_daily_revenue"),
        ratio(orders, days).alias("avg_daily_orders"),
    )


def daily_revenue(current: DataFrame) -> DataFrame:
    """Revenue per calendar day with a sale, in date order; quiet days are absent."""
    return (
        current.groupBy(F.to_date("sale_date").alias("sale_date"))
        .agg(sum_or_zero("amount").alias("_rev"))
        .select("sale_date", money("_rev").alias("revenue"))
        .orderBy("sale_date")
    )


def monthly_region_trend(sales: DataFrame, key: str = "region") -> DataFrame:
    """Revenue and orders per (month, region) with growth over the calendar month before.

    Only the immediately preceding month counts: after a gap the previous
    revenue is NULL.  The window runs over the monthly aggregate, one small
    partition per region.
    """
    agg = (
        sales.where(F.col(key).isNotNull())
        .groupBy(month_start("sale_date").alias("month"), key)
        .agg(sum_or_zero("amount").alias("_rev"), F.count("sale_id").alias("orders"))
    )
    w = Window.partitionBy(key).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("_rev").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)
    with_prev = agg.select(
        "month", key, "_rev", "orders", F.when(adjacent, prev_rev).alias("_prev_rev")
    )
    return with_prev.select(
        "month",
        key,
        money("_rev").alias("revenue"),
        F.col("orders").cast("long"),
        money("_prev_rev").alias("previous_revenue"),
        growth(F.col("_rev"), F.col("_prev_rev")).alias("mom_growth"),
    ).orderBy("month", key)


def monthly_rep_summary(sales: DataFrame, key: str = "sales_rep") -> DataFrame:
    """Per (month, rep): orders, exact revenue and cost, distinct customers."""
    return (
        sales.where(F.col(key).isNotNull())
        .groupBy(month_start("sale_date").alias("month"), key)
        .agg(
            F.count("sale_id").cast("long").alias("orders"),
            sum_or_zero("amount").cast("decimal(18,2)").alias("revenue"),
            sum_or_zero("cost").cast("decimal(18,2)").alias("cost"),
            F.count_distinct("customer_id").cast("long").alias("customers"),
        )
    )


def rep_monthly_rank_history(sales: DataFrame, key: str = "sales_rep") -> DataFrame:
    """Each rep's revenue and revenue rank in every month on record.

    The rank window is partitioned by month and runs over the monthly
    aggregate (one row per rep and month), never over order lines.
    """
    agg = (
        sales.where(F.col(key).isNotNull())
        .groupBy(month_start("sale_date").alias("month"), key)
        .agg(sum_or_zero("amount").alias("_rev"), F.count("sale_id").alias("deals_closed"))
    )
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("_rev"))).cast("long")
    return agg.select(
        "month", key, money("_rev").alias("total_revenue"),
        F.col("deals_closed").cast("long"), rank.alias("revenue_rank"),
    ).orderBy("month", "revenue_rank", key)


def region_category_revenue(current: DataFrame, catalog: DataFrame, key: str = "region") -> DataFrame:
    """Current revenue, cost and margin per (region, category).

    Order lines are reduced to (product, region) pairs before the catalog join;
    NULL regions, unknown products and NULL categories drop out.
    """
    per_pair = (
        current.where(F.col(key).isNotNull())
        .groupBy("product_id", key)
        .agg(sum_or_zero("amount").alias("_rev"), sum_or_zero("cost").alias("_cost"), F.count("sale_id").alias("_units"))
    )
    dim = catalog.where(F.col("category").isNotNull()).select("product_id", "category")
    agg = per_pair.join(dim, "product_id").groupBy(key, "category").agg(
        sum_or_zero("_rev").alias("_rev"), sum_or_zero("_cost").alias("_cost"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units_sold"),
    )
    rev, cost = F.col("_rev"), F.col("_cost")
    return agg.select(
        key, "category", "units_sold", money(rev).alias("revenue"), money(cost).alias("cost"),
        pct(rev - cost, rev).alias("margin_pct"),
    ).orderBy(key, F.desc("revenue"), "category")
