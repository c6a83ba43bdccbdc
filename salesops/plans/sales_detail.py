"""Jobs on single sales and their buyers, over a data folder holding ``sale_records`` and ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.operators import buyers
from salesops.operators import sales_detail as ops
from salesops.operators.funnel import latest_instant
from salesops.sources import tables
from salesops.sources.workspace import finish_run, start_run


def run_clean_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write the clean sales table and how many lines were read, dropped as repeats and kept.

    Both go to a new run folder, which becomes the current output once they are complete.
    """
    run = start_run(spark, "clean_sales", data_dir, out_dir)
    paths = {name: run.table(name) for name in ("distinct_sales", "clean_sales", "summary")}
    lines = tables.sale_records(spark, data_dir)
    lines.distinct().write.parquet(paths["distinct_sales"])
    once = spark.read.schema(lines.schema).parquet(paths["distinct_sales"])
    ops.clean_sales(once, tables.products(spark, data_dir)).write.parquet(paths["clean_sales"])
    original, clean = lines.count(), spark.read.parquet(paths["clean_sales"]).count()
    summary = [("original_lines", original), ("repeated_lines_removed", original - clean), ("clean_lines", clean)]
    spark.createDataFrame(summary, "metric string, value long").coalesce(1).write.parquet(paths["summary"])
    finish_run(spark, run)
    return paths


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean sales table and return it: no repeats, one spelling for each name, one category."""
    return spark.read.parquet(run_clean_sales(spark, data_dir)["clean_sales"])


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures for every combination of region, rep and category, with all totals."""
    return ops.sales_cube(tables.sale_records(spark, data_dir), tables.products(spark, data_dir))


def unusual_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per region, marked where it is far from what the weekday usually brings."""
    return ops.unusual_days(tables.sale_records(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers won in each month come back later, and what they spend."""
    return buyers.cohort_retention(tables.sale_records(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that customers buy on the same day."""
    return buyers.bought_together(tables.sale_records(spark, data_dir))


def run_repeat_purchase_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write each customer's chance to buy in the next 30 days, and the test of such chances beside a yardstick."""
    run = start_run(spark, "repeat_purchase_scores", data_dir, out_dir)
    paths = {name: run.table(name) for name in ("scores", "test")}
    sales = tables.sale_records(spark, data_dir)
    latest = latest_instant(sales, "sale_date")
    chances = buyers.repeat_purchase_chances(sales if latest else sales.where(F.lit(False)), latest or buyers.NO_SALE)
    chances.write.parquet(paths["scores"])
    buyers.repeat_purchase_test(spark.read.parquet(paths["scores"])).write.parquet(paths["test"])
    finish_run(spark, run)
    return paths


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to buy in the next 30 days, with the same estimate for the last 30 and what came of it."""
    return spark.read.parquet(run_repeat_purchase_scores(spark, data_dir)["scores"]).drop("recent")


# Reference SQL (DuckDB) of the queries above, over views named like the tables.

_CATALOG_SQL = """
_spelled AS (
  SELECT lower(name) AS key, name, count(*) AS n
  FROM (SELECT regexp_replace(category, '^\\s+|\\s+$', '', 'g') AS name FROM products) WHERE name <> '' GROUP BY ALL),
_category AS (SELECT key, arg_min(name, (-n, name)) AS name FROM _spelled GROUP BY key),
catalog AS (
  SELECT product_id, min(name) AS category FROM products
  JOIN _category ON key = lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) GROUP BY product_id)
"""


def _unified_sql(column: str) -> str:
    return f"""
{column}_names AS (
  SELECT key, arg_min(name, (-n, name)) AS {column} FROM (
    SELECT lower(name) AS key, name, count(*) AS n
    FROM (SELECT regexp_replace({column}, '^\\s+|\\s+$', '', 'g') AS name FROM s) WHERE name <> '' GROUP BY ALL) GROUP BY key)"""


CLEAN_SALES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM sale_records), {_unified_sql('sales_rep')}, {_unified_sql('region')}, {_CATALOG_SQL}
SELECT sale_id, sale_date, customer_id, product_id, r.sales_rep, g.region, amount, cost, category FROM s
LEFT JOIN sales_rep_names r ON r.key = lower(regexp_replace(s.sales_rep, '^\\s+|\\s+$', '', 'g'))
LEFT JOIN region_names g ON g.key = lower(regexp_replace(s.region, '^\\s+|\\s+$', '', 'g'))
LEFT JOIN catalog USING (product_id)
"""

_CUBE_FIGURES_SQL = """
  count(sale_id) AS orders, count(DISTINCT customer_id) AS customers,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS cost
"""


def _cube_level_sql(region: bool, rep: bool, category: bool) -> str:
    used = [c for c, chosen in (("region", region), ("sales_rep", rep), ("category", category)) if chosen]
    columns = ", ".join(c if c in used else f"NULL AS {c}" for c in ops.LEVELS)
    source = "sale_records JOIN products USING (product_id)" if category else "sale_records"
    given = " AND ".join(f"{c} IS NOT NULL" for c in used) or "true"
    return f"SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, {columns}, {_CUBE_FIGURES_SQL} FROM {source} WHERE {given} GROUP BY ALL"


SALES_CUBE_SQL = (
    "SELECT *, CAST(revenue - cost AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) * 100 AS margin_pct FROM ("
    + " UNION ALL ".join(_cube_level_sql(bool(i & 1), bool(i & 2), bool(i & 4)) for i in range(8))
    + ")"
)

UNUSUAL_REVENUE_DAYS_SQL = """
WITH s AS (SELECT lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g')) AS region, CAST(sale_date AS DATE) AS day, amount FROM sale_records),
f AS (SELECT region, min(day) AS first FROM s WHERE region <> '' GROUP BY region),
d AS (SELECT region, first, CAST(unnest(generate_series(first, (SELECT max(day) FROM s), INTERVAL 1 DAY)) AS DATE) AS day FROM f),
r AS (SELECT region, first, day, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue FROM d LEFT JOIN s USING (region, day) GROUP BY ALL),
b AS (
  SELECT a.region, a.day, a.revenue, list(b.revenue) AS before FROM r a
  JOIN r b ON a.region = b.region AND a.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56) WHERE a.day - 56 >= a.first GROUP BY ALL),
e AS (SELECT *, CAST(list_sort(before)[4] + list_sort(before)[5] AS DECIMAL(20,4)) / 2 AS expected FROM b),
m AS (SELECT *, list_sort(list_transform(before, lambda x: abs(x - expected))) AS apart FROM e)
SELECT r.region, r.day AS sale_day, r.revenue, CAST(expected AS DOUBLE) AS expected, CAST((apart[4] + apart[5]) / 2 AS DOUBLE) AS spread,
       round(abs(r.revenue - expected), 4) > round(10 * (apart[4] + apart[5]) / 2, 4) AS unusual
FROM r LEFT JOIN m USING (region, day)
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH s AS (SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, amount FROM sale_records WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM s GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, count(DISTINCT customer_id) AS customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size * 100 AS retention_rate, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
FROM s JOIN c USING (customer_id) JOIN z USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT customer_id, CAST(sale_date AS DATE) AS day, product_id FROM sale_records
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND (amount IS NULL OR amount >= 0)),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, day FROM b)),
c AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.day = y.day AND x.product_id < y.product_id GROUP BY ALL HAVING count(*) >= 3)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b, baskets / a.n AS share_a, baskets / b.n AS share_b,
       CAST(baskets AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM c JOIN p a ON a.product_id = product_a JOIN p b ON b.product_id = product_b, t
"""
