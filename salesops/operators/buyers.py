"""What customers do over time: coming back, buying things together, buying again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesops.functions.numeric import safe_divide, sum_or_zero
from salesops.functions.temporal import month_start, ntz_literal


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers and revenue by the month of a customer's first sale and the months since.

    Sales are summed up by customer and month first, so one busy customer is a
    row a month.  Sales without a customer are left out; quiet months are absent.
    """
    months = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month_start("sale_date").alias("month")).agg(F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    number = lambda day: F.year(day) * 12 + F.month(day)
    cohorts = months.withColumn("cohort_month", first).withColumn("months_since", number("month") - number("cohort_month"))
    cohorts = cohorts.groupBy("cohort_month", "months_since").agg(F.count("*").alias("customers"), sum_or_zero("amount").cast("decimal(18,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (safe_divide("customers", "cohort_size") * 100).alias("retention_rate"), "revenue",
    )


def bought_together(sales: DataFrame, least: int = 3) -> DataFrame:
    """Pairs of products that at least ``least`` baskets share, with how much more often than chance.

    A basket is what one customer buys on one day, returns left out.  Products in
    fewer baskets than that can't be in such a pair and are dropped before
    baskets are paired with themselves.
    """
    sold = sales.where("customer_id IS NOT NULL AND product_id IS NOT NULL AND (amount IS NULL OR amount >= 0)")
    lines = sold.select("customer_id", F.to_date("sale_date").alias("day"), "product_id").distinct()
    products = lines.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    frequent = lines.join(products.select("product_id"), "product_id")
    a = frequent.withColumnRenamed("product_id", "product_a")
    b = frequent.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, ["customer_id", "day"]).where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least)
    for side in "ab":
        pairs = pairs.join(products.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    everything = lines.select("customer_id", "day").distinct().count()
    return pairs.select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
        safe_divide("baskets", "baskets_a").alias("share_a"),
        safe_divide("baskets", "baskets_b").alias("share_b"),
        (F.col("baskets").cast("double") * everything / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )


# Stands for the latest sale where there is none.
NO_SALE = dt.datetime(2000, 1, 1)

# How many earlier periods the chances are learned from.
LEARNED_PERIODS = 6


def repeat_purchase_chances(sales: DataFrame, latest: dt.datetime, days: int = 30) -> DataFrame:
    """Each customer's chance to buy in the ``days`` after ``latest``, and a test one period earlier.

    Columns customer_id, score, test_score, test_bought, and recent: the rows in
    the 90 days up to the test.  Customers are grouped by how often they have
    bought so far, in steps of about a quarter, and by whether they last did within
    30 days, 90 days or longer ago.  A group's chance is the share of its members
    that bought in the period that followed, over the six periods before, drawn
    towards the share of all customers where a group is small.  Chances as of a
    moment use rows up to that moment only.
    """
    moments = [latest - dt.timedelta(days=days * back) for back in range(LEARNED_PERIODS + 2)]
    at = F.col("sale_date")
    facts = [F.count_if((at <= ntz_literal(moments[1])) & (at > ntz_literal(moments[1] - dt.timedelta(days=90)))).alias("recent")]
    for i, moment in enumerate(moments):
        facts += [
            F.count_if(at <= ntz_literal(moment)).alias(f"n{i}"),
            F.max(F.when(at <= ntz_literal(moment), at)).alias(f"last{i}"),
            (F.count_if((at > ntz_literal(moment)) & (at <= ntz_literal(moment + dt.timedelta(days=days)))) > 0).alias(f"buys{i}"),
        ]
    customers = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*facts)

    def group(i: int) -> Column:
        """NULL before a customer's first purchase."""
        age = F.timestamp_diff("DAY", F.col(f"last{i}"), ntz_literal(moments[i]))
        age = F.when(age < 30, 0).when(age < 90, 1).otherwise(2)
        return F.when(F.col(f"n{i}") > 0, F.floor(F.log2(f"n{i}") * 3) * 3 + age)

    scored = customers
    for i, name in ((0, "score"), (1, "test_score")):
        learned = [F.struct(group(k).alias("group"), F.col(f"buys{k}").alias("buys")) for k in range(i + 1, i + 1 + LEARNED_PERIODS)]
        seen = customers.select(F.inline(F.array(*learned))).where(F.col("group").isNotNull())
        seen = seen.groupBy("group").agg(F.count("*").alias("n"), F.count_if("buys").alias("bought"))
        total = seen.agg(F.sum("n").alias("n"), F.sum("bought").alias("bought")).first()
        overall = ((total.bought or 0) + 0.5) / ((total.n or 0) + 1)
        chance = (F.col("bought") + 20 * overall) / (F.col("n") + 20)
        table = F.broadcast(seen.select(F.col("group").alias("_group"), chance.alias(name)))  # groups are few, whatever the data
        scored = scored.join(table, group(i) == F.col("_group"), "left").drop("_group")
        scored = scored.withColumn(name, F.when(F.col(f"n{i}") > 0, F.coalesce(name, F.lit(overall))))
    bought = F.when(F.col("test_score").isNotNull(), F.col("buys1"))
    return scored.select("customer_id", "score", "test_score", bought.alias("test_bought"), "recent")


def repeat_purchase_test(chances: DataFrame) -> DataFrame:
    """The mean log loss of the test beside a yardstick's.

    The yardstick gives each customer the share of those that did buy among
    customers with as many recent purchases (0, 1, 2, 3 or more).
    """
    tested = chances.where(F.col("test_score").isNotNull()).groupBy(F.least("recent", F.lit(3)).alias("often")).agg(
        F.count("*").alias("n"),
        F.count_if("test_bought").alias("bought"),
        F.sum(-F.ln(F.when(F.col("test_bought"), F.col("test_score")).otherwise(1 - F.col("test_score")))).alias("loss"),
    )
    share = F.col("bought") / F.col("n")
    part = lambda n, p: F.when(n > 0, -n * F.ln(p)).otherwise(0.0)
    yardstick = part(F.col("bought"), share) + part(F.col("n") - F.col("bought"), 1 - share)
    return tested.agg(
        F.sum("n").alias("customers"),
        F.try_divide(F.sum("loss"), F.sum("n")).alias("log_loss"),
        F.try_divide(F.sum(yardstick), F.sum("n")).alias("yardstick_log_loss"),
    )
