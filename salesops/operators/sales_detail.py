"""Sales cleaned line by line, summed up at every level, and watched day by day."""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesops.functions.numeric import safe_divide, sum_or_zero
from salesops.functions.temporal import month_start
from salesops.functions.text import lower_full, strip_unicode
from salesops.operators.lookup import small_side
from salesops.sources.schemas import SALE_RECORDS

LEVELS = ("region", "sales_rep", "category")


def common_spellings(names: DataFrame) -> DataFrame:
    """One spelling for all that differ only in case and outer blanks: ``_key`` and ``_name``.

    ``names`` has the column ``name`` and how often it occurs, ``n``.  The most
    frequent stripped spelling stands for all, the first by code point if there
    are several.  NULL and blank names are left out.
    """
    stripped = names.select(strip_unicode("name").alias("name"), "n").where("name <> ''").groupBy("name").agg(F.sum("n").alias("n"))
    best = F.min(F.struct(-F.col("n"), "name"))["name"]
    return small_side(stripped.groupBy(lower_full("name").alias("_key")).agg(best.alias("_name")))


def with_common_spelling(rows: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``rows`` with ``column`` written as in ``spellings``; blank text becomes NULL."""
    found = rows.withColumn("_key", lower_full(strip_unicode(column))).join(spellings, "_key", "left")
    return found.withColumn(column, F.col("_name")).drop("_key", "_name")


def product_categories(products: DataFrame) -> DataFrame:
    """One category for each product that has any: the first by code point of its names, in common spelling."""
    spellings = common_spellings(products.select(F.col("category").alias("name"), F.lit(1).alias("n")))
    named = with_common_spelling(products.select("product_id", "category"), "category", spellings)
    return named.where(F.col("category").isNotNull()).groupBy("product_id").agg(F.min("category").alias("category"))


def clean_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``lines``, each sale once, with reps and regions in one spelling and the product's category."""
    clean = lines
    for column in ("sales_rep", "region"):
        clean = with_common_spelling(clean, column, common_spellings(lines.groupBy(F.col(column).alias("name")).agg(F.count("*").alias("n"))))
    return clean.join(product_categories(products), "product_id", "left").select(*SALE_RECORDS.names, "category")


#: Sales that one task spreads over the levels of the cube.
SALES_PER_TASK = 500_000


def sales_cube(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly figures for every combination of region, sales rep and category, and every total over them.

    NULL in one of the three columns means all of its values; a sale without a
    value counts in the totals over that column only.  Levels with a category
    count a sale once for each catalog row of its product.  All that a customer
    buys in a month is brought to one task, which tells customers apart at every
    level; only figures without customers are shuffled from there.
    """
    by_category = products.where(F.col("category").isNotNull()).groupBy("product_id", "category").agg(F.count("*").alias("times"))
    categories = by_category.groupBy("product_id").agg(F.collect_list(F.struct("category", "times")).alias("categories"))
    lines = sales.select(
        month_start("sale_date").alias("month"), "region", "sales_rep", "customer_id", "product_id",
        F.col("sale_id").isNotNull().cast("long").alias("orders"), "amount", "cost",
    ).join(categories, "product_id", "left")
    # Sales without a customer need not meet, so they are dealt out by product.
    lines = lines.withColumn("spread", F.when(F.col("customer_id").isNull(), F.col("product_id")))
    at_least = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buyer = ["month", "customer_id", "spread"]
    lines = lines.repartition(max(at_least, -(-sales.count() // SALES_PER_TASK)), *buyer)

    # The plain levels take each sale once, those with a category once for each catalog row.
    every = F.struct(F.lit(None).cast("string").alias("category"), F.lit(1).cast("long").alias("times"))
    lines = lines.select("*", F.inline(F.concat(F.array(every), F.coalesce("categories", F.array().cast("array<struct<category:string,times:bigint>>")))))
    chosen = [c for n in range(3) for c in itertools.combinations(LEVELS[:2], n)]
    given = [functools.reduce(Column.__and__, [F.col(c).isNotNull() for c in level], F.lit(True)) for level in chosen]
    level = lambda columns: F.struct(*[(F.col(c) if c in columns else F.lit(None).cast("string")).alias(f"_{c}") for c in LEVELS[:2]])
    levels = F.array_compact(F.array(*[F.when(known, level(columns)) for known, columns in zip(given, chosen)]))
    lines = lines.select(*buyer, "category", "times", "orders", "amount", "cost", F.inline(levels))
    times = F.col("times")
    buyers = lines.groupBy(*buyer, "category", *[f"_{c}" for c in LEVELS[:2]]).agg(
        F.sum(F.col("orders") * times).alias("orders"), F.sum(F.col("amount") * times).alias("revenue"), F.sum(F.col("cost") * times).alias("cost"),
    )
    money = lambda c: sum_or_zero(c).cast("decimal(18,2)").alias(c)
    cube = buyers.groupBy("month", *[F.col(f"_{c}").alias(c) for c in LEVELS[:2]], "category").agg(
        F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"), money("revenue"), money("cost")
    )
    margin = safe_divide(F.col("revenue") - F.col("cost"), "revenue") * 100
    return cube.withColumn("margin_pct", margin)


def _middle(values: Column) -> Column:
    """The sum of the middle two of eight numbers: twice their median."""
    ordered = F.sort_array(values)
    return ordered[3] + ordered[4]


def unusual_days(sales: DataFrame, times: int = 10) -> DataFrame:
    """Daily revenue of each region, and whether it is far from what that weekday usually brings.

    ``expected`` is the median of the same weekday in the eight weeks before,
    ``spread`` the median distance from it; a day is ``unusual`` if it is more
    than ``times`` the spread away.  Medians resist single outliers, which
    therefore don't shift what later days are held against.  All three are NULL
    until a region has been selling for that long.  Comparisons use whole cents.
    """
    region = lower_full(strip_unicode("region"))
    daily = sales.groupBy(region.alias("region"), F.to_date("sale_date").alias("sale_day")).agg(F.sum("amount").alias("revenue"))
    last = sales.agg(F.to_date(F.max("sale_date"))).first()[0]
    daily = daily.where("region <> ''")
    days = daily.groupBy("region").agg(F.min("sale_day").alias("first"))
    days = days.select("region", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("sale_day"))
    filled = days.join(daily, ["region", "sale_day"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)"))

    order = Window.partitionBy("region").orderBy("sale_day")  # one row for each day
    cents = (F.col("revenue") * 100).cast("long")
    before = F.array(*[F.lag("cents", 7 * week).over(order) for week in range(1, 9)])
    held = filled.withColumn("cents", cents).withColumn("before", before)
    known = ~F.exists("before", lambda x: x.isNull())
    held = held.withColumn("twice", F.when(known, _middle(F.col("before"))))
    held = held.withColumn("apart", F.when(known, _middle(F.transform("before", lambda x: F.abs(2 * x - F.col("twice"))))))
    return held.select(
        "region", "sale_day", "revenue",
        (F.col("twice") / 200).alias("expected"),
        (F.col("apart") / 400).alias("spread"),
        (2 * F.abs(2 * F.col("cents") - F.col("twice")) > times * F.col("apart")).alias("unusual"),
    )
