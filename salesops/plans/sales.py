"""Sales performance jobs over a data folder holding ``sale_records`` and ``products``.

The current month is the month of the latest sale; see
``salesops.operators.sales`` for the period rules.  Reports that need the
current month only read it: the bounds are literals pushed into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from salesops.operators import sales as ops
from salesops.operators.distributions import (
    exact_percentiles,
    grouped_density,
    grouped_histogram,
    quantile_sketches,
    quantiles_from_sketches,
)
from salesops.functions.temporal import month_start
from salesops.operators.reshape import metrics_long
from salesops.sources import tables
from salesops.sources.csv import read_csv_table
from salesops.sources.periods import read_periods, write_periods
from salesops.sources.schemas import MONEY, PRODUCTS, SALE_RECORDS
from salesops.sources.workspace import finish_run, job_dir, new_run_id, start_run

# Layout of the month-partitioned rep summary: data files, then with partition columns.
_MONTHLY_REP_SCHEMA = "sales_rep string, orders bigint, revenue decimal(18,2), cost decimal(18,2), customers bigint, month date"
_MONTHLY_REP_TABLE_SCHEMA = _MONTHLY_REP_SCHEMA + ", run string"

# The month restated by the backfill report.
BACKFILL_MONTH = dt.date(2024, 3, 1)
LEADERBOARD_SIZE = 10


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sale_records(spark, data_dir)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_month(_sales(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str, periods=(ops.CURRENT, ops.PREVIOUS, ops.LAST_YEAR)) -> DataFrame:
    return ops.label_periods(_sales(spark, data_dir), periods=periods)


def label_sales_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the current month, the month before and the same month last year, labelled."""
    return _labelled(spark, data_dir)


def monthly_core_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, cost, profit, margin, customers and reps of the current month."""
    return ops.core_metrics(_current(spark, data_dir))


def core_metrics_for_month(spark: SparkSession, data_dir: str, month: dt.date = BACKFILL_MONTH) -> DataFrame:
    """The core metrics of a chosen past month, unaffected by later sales."""
    return ops.core_metrics(ops.current_month(_sales(spark, data_dir), month))


def monthly_core_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core metrics of every month on record, in one pass."""
    return ops.monthly_core_metrics_history(_sales(spark, data_dir))


def core_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current month's core metrics as (metric, value) rows."""
    return metrics_long(ops.core_metrics(_current(spark, data_dir)))


def growth_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current month against last month and the same month last year."""
    return ops.growth_metrics(_labelled(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by current revenue, with margin, share and growth."""
    return ops.regional_performance(_labelled(spark, data_dir, (ops.CURRENT, ops.PREVIOUS)))


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rep's current-month deals, revenue, margin, ratios and rank."""
    return ops.rep_performance(_current(spark, data_dir))


def top_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reps with most current-month revenue."""
    return ops.top_reps(_current(spark, data_dir), LEADERBOARD_SIZE)


def rep_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rep's share of current-month revenue."""
    return ops.rep_revenue_share(_current(spark, data_dir))


def rep_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rep's revenue this month beside last month's, with growth."""
    return ops.rep_month_over_month(_labelled(spark, data_dir, (ops.CURRENT, ops.PREVIOUS)))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-month sales per product category."""
    return ops.category_performance(_current(spark, data_dir), tables.products(spark, data_dir))


def category_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by current-month revenue."""
    return ops.category_revenue_rank(_current(spark, data_dir), tables.products(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-line executive summary of the current month."""
    return ops.executive_summary(_current(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-month revenue per calendar day."""
    return ops.daily_revenue(_current(spark, data_dir))


def sales_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale line with its product category, unknown products kept."""
    return ops.attach_category(_sales(spark, data_dir), tables.products(spark, data_dir))


def monthly_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per region and month, with month-over-month growth."""
    return ops.monthly_region_trend(_sales(spark, data_dir))


def sale_amount_percentiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conservative, expected and aggressive deal sizes per region (P25, P50, P90)."""
    p = exact_percentiles(
        _sales(spark, data_dir), "region", "amount", names=("conservative", "expected", "aggressive")
    )
    return p.select(
        "region",
        *[F.bround(F.col(c), 2).cast("double").alias(c) for c in ("conservative", "expected", "aggressive")],
    )


def amount_month_sketches(sales: DataFrame) -> DataFrame:
    """KLL sketches of sale amounts (in cents) per (region, month), storable and mergeable."""
    cents = sales.select(
        "region", month_start("sale_date").alias("month"), (F.col("amount") * 100).cast("long").alias("_cents")
    )
    return quantile_sketches(cents, ["region", "month"], "_cents")


def stored_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an amount sketch per month and region; from the stored ones, percentiles of each month and its year.

    The year is the 12 months ending with the month.  A rerun replaces only
    the months in its input.
    """
    root = job_dir(spark, "amount_month_sketches", data_dir)
    write_periods(amount_month_sketches(_sales(spark, data_dir)), "month", root)
    stored = read_periods(spark, "month", root, "region string, month date, sketch binary")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead")
    later = stored.select("region", "month", "sketch", ahead).withColumn("month", F.add_months("month", F.col("ahead")))
    keys, names = ["month", "region"], ("p25", "p50", "p90")
    months = quantiles_from_sketches(stored, keys, names=names)
    years = quantiles_from_sketches(later, keys, names=[f"year_{n}" for n in names])
    both = months.join(years, keys)
    return both.select(*keys, *[(F.col(c) / 100).cast(MONEY).alias(c) for c in both.columns if c not in keys])


def approx_sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based P25, P50 and P90 sale amounts per region over the whole history.

    Monthly sketches per region are merged, so a stored table of monthly
    sketches answers the same question without rereading old order lines.
    Each result is one of the region's amounts, within about 0.1% of rank.
    """
    q = quantiles_from_sketches(amount_month_sketches(_sales(spark, data_dir)), "region", names=("p25", "p50", "p90"))
    return q.select("region", *[(F.col(c) / 100).cast(MONEY).alias(c) for c in ("p25", "p50", "p90")])


def sale_amount_histogram_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's sale amounts in 40 equal-width bins."""
    return grouped_histogram(_sales(spark, data_dir), "region", "amount", 40)


def sale_amount_density_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """A smooth density of current-month sale amounts per region on 200 points."""
    return grouped_density(_current(spark, data_dir), "region", "amount", 200, 40)


def rep_monthly_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rep's revenue and rank in each month on record."""
    return ops.rep_monthly_rank_history(_sales(spark, data_dir))


def region_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-month revenue, cost and margin per region and category."""
    return ops.region_category_revenue(_current(spark, data_dir), tables.products(spark, data_dir))


def run_sales_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    sales: DataFrame | None = None, catalog: DataFrame | None = None,
) -> dict[str, str]:
    """The monthly report: breakdown tables written, plus the 30-metric KPI table.

    Order lines and products come from ``data_dir`` unless given (read from
    CSV, say).  Reads the three compared months once, then writes from them the regional
    table, the top-10 leaderboard, the category table, the daily trend and the
    KPI table (core, growth and summary metrics, each name prefixed by its
    source).
    """
    run = start_run(spark, "sales_dashboard", data_dir, out_dir)
    sales = _sales(spark, data_dir) if sales is None else sales
    catalog = tables.products(spark, data_dir) if catalog is None else catalog
    paths = {
        "regions": run.table("regional_performance"),
        "leaderboard": run.table("top_reps"),
        "categories": run.table("category_performance"),
        "daily": run.table("daily_revenue"),
        "metrics": run.table("kpis"),
    }
    # The three compared months are read from the order lines once and kept
    # (memory, spilling to disk) while every table below is derived from them.
    labelled = ops.label_periods(sales).persist(StorageLevel.MEMORY_AND_DISK)
    current = labelled.where(F.col("period") == ops.CURRENT).drop("period")
    try:
        ops.regional_performance(labelled).write.parquet(paths["regions"])
        ops.top_reps(current, LEADERBOARD_SIZE).write.parquet(paths["leaderboard"])
        ops.category_performance(current, catalog).write.parquet(paths["categories"])
        ops.daily_revenue(current).write.parquet(paths["daily"])
        kpis = (
            metrics_long(ops.core_metrics(current), prefix="core_")
            .unionByName(metrics_long(ops.growth_metrics(labelled), prefix="growth_"))
            .unionByName(metrics_long(ops.executive_summary(current), prefix="summary_"))
        )
        kpis.write.parquet(paths["metrics"])
    finally:
        labelled.unpersist()
    finish_run(spark, run)
    return paths


def sales_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly report and return its KPI table."""
    paths = run_sales_dashboard(spark, data_dir)
    return spark.read.parquet(paths["metrics"])


def dashboard_figures(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Every figure of a written dashboard in one table: section, item, metric, value.

    Sections ``core``, ``growth`` and ``summary`` hold the KPIs, with an empty
    item; ``region``, ``rep``, ``category`` and ``day`` hold the breakdowns.
    """
    name = F.col("metric")
    figures = spark.read.parquet(paths["metrics"]).select(
        F.substring_index(name, "_", 1).alias("section"), F.lit("").alias("item"),
        F.regexp_replace(name, "^[a-z]+_", "").alias("metric"), "value",
    )
    breakdowns = (
        ("region", "regions", "region"), ("rep", "leaderboard", "sales_rep"),
        ("category", "categories", "category"), ("day", "daily", "sale_date"),
    )
    for section, table, item in breakdowns:
        rows = spark.read.parquet(paths[table])
        metrics = [c for c in rows.columns if c != item]
        wide = rows.select(
            F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
            *[F.col(m).cast("double").alias(m) for m in metrics],
        )
        figures = figures.unionByName(wide.unpivot(["section", "item"], metrics, "metric", "value"))
    return figures


def sales_dashboard_from_csv(spark: SparkSession, sales_path: str, products_path: str) -> DataFrame:
    """Run the monthly report on headed CSV files and return all its figures."""
    sales, catalog = read_sales_csv(spark, sales_path, products_path)
    return dashboard_figures(spark, run_sales_dashboard(spark, sales_path, sales=sales, catalog=catalog))


def write_monthly_rep_summary(spark: SparkSession, sales: DataFrame, root: str) -> str:
    """Add one run of per-(month, rep) results to the month-partitioned table at ``root``.

    The run's rows are written, partitioned by month, into a new run folder;
    only after that write has committed are its months recorded in the
    table's month log.  Reading the table takes, for every month, the latest
    recorded run, so a rerun replaces exactly the months in its input, a
    stopped run leaves no partial month visible, and no file is ever deleted.
    Returns the run id.
    """
    run_id = new_run_id()
    summary = ops.monthly_rep_summary(sales)
    summary.repartition("month").write.partitionBy("month").parquet(f"{root}/runs/run={run_id}")
    written = spark.read.schema(_MONTHLY_REP_SCHEMA).parquet(f"{root}/runs/run={run_id}")
    months = written.select("month").distinct().withColumn("run", F.lit(run_id))
    months.coalesce(1).write.mode("append").parquet(f"{root}/month_log")
    return run_id


def read_monthly_rep_summary(spark: SparkSession, root: str) -> DataFrame:
    """The month-partitioned rep summary: for every month, its latest recorded run."""
    log = spark.read.schema("month date, run string").parquet(f"{root}/month_log")
    current = log.groupBy("month").agg(F.max("run").alias("run"))
    table = spark.read.option("basePath", f"{root}/runs").schema(_MONTHLY_REP_TABLE_SCHEMA).parquet(f"{root}/runs")
    return table.join(current, ["run", "month"], "left_semi").select(
        "month", "sales_rep", "orders", "revenue", "cost", "customers"
    )


def monthly_rep_summary_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month-partitioned rep summary and return the table's contents."""
    root = job_dir(spark, "monthly_rep_summary-v2", data_dir)
    write_monthly_rep_summary(spark, _sales(spark, data_dir), root)
    return read_monthly_rep_summary(spark, root)


def read_sales_csv(spark: SparkSession, sales_path: str, products_path: str) -> tuple[DataFrame, DataFrame]:
    """Order lines and the product catalog from headed CSV with declared schemas.

    An unreadable non-empty sale date fails the job.
    """
    sales = read_csv_table(spark, sales_path, SALE_RECORDS)
    catalog = read_csv_table(spark, products_path, PRODUCTS)
    return sales, catalog



# Reference SQL (DuckDB) of the queries above, over views named like the tables.


def _r2_sql(x: str) -> str:
    return f"(round_even(CAST({x} AS DOUBLE) * 100, 0) / 100 + 0.0)"


def _pct_sql(a: str, b: str) -> str:
    return _r2_sql(f"(CAST({a} AS DOUBLE) * 100) / nullif(CAST({b} AS DOUBLE), 0)")


def _ratio_sql(a: str, b: str) -> str:
    return _r2_sql(f"CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0)")


_PERIODS_SQL = """
m AS (SELECT CAST(date_trunc('month', max(sale_date)) AS TIMESTAMP) AS m FROM sale_records),
labelled AS (
  SELECT s.*,
         CASE WHEN sale_date >= m THEN 'current'
              WHEN sale_date >= m - INTERVAL 1 MONTH AND sale_date < m THEN 'previous'
              WHEN sale_date >= m - INTERVAL 12 MONTH AND sale_date < m - INTERVAL 11 MONTH THEN 'last_year'
         END AS period
  FROM sale_records s, m),
c AS (SELECT * EXCLUDE (period) FROM labelled WHERE period = 'current')
"""

LABEL_SALES_PERIODS_SQL = "WITH " + _PERIODS_SQL + "SELECT * FROM labelled WHERE period IS NOT NULL"


def _core_sql(source: str, group: str = "") -> str:
    select_key = f"{group}, " if group else ""
    group_by = f" GROUP BY {group}" if group else ""
    return f"""
SELECT {select_key}CAST(total_orders AS BIGINT) AS total_orders, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(cost AS DOUBLE) AS total_cost, CAST(rev - cost AS DOUBLE) AS gross_profit,
       CAST(unique_customers AS BIGINT) AS unique_customers, CAST(active_reps AS BIGINT) AS active_reps,
       {_pct_sql('rev - cost', 'rev')} AS gross_margin_pct,
       {_ratio_sql('rev', 'total_orders')} AS avg_order_value,
       {_ratio_sql('rev', 'unique_customers')} AS revenue_per_customer
FROM (SELECT {select_key}count(*) AS total_orders, coalesce(sum(amount), 0) AS rev, coalesce(sum(cost), 0) AS cost,
             count(DISTINCT customer_id) AS unique_customers, count(DISTINCT sales_rep) AS active_reps
      FROM {source}{group_by})"""


MONTHLY_CORE_METRICS_SQL = "WITH " + _PERIODS_SQL + _core_sql("c")

CORE_METRICS_FOR_MONTH_SQL = "WITH mc AS (SELECT * FROM sale_records WHERE sale_date >= TIMESTAMP '2024-03-01' AND sale_date < TIMESTAMP '2024-04-01')" + _core_sql("mc")

MONTHLY_CORE_METRICS_HISTORY_SQL = (
    "WITH h AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, * FROM sale_records)"
    + _core_sql("h", "month")
)

GROWTH_METRICS_SQL = "WITH " + _PERIODS_SQL + f""", g AS (
  SELECT coalesce(sum(amount) FILTER (WHERE period = 'current'), 0) AS cur,
         coalesce(sum(amount) FILTER (WHERE period = 'previous'), 0) AS prev,
         coalesce(sum(amount) FILTER (WHERE period = 'last_year'), 0) AS ly,
         count(*) FILTER (WHERE period = 'current') AS co, count(*) FILTER (WHERE period = 'previous') AS po,
         count(DISTINCT customer_id) FILTER (WHERE period = 'current') AS cc,
         count(DISTINCT customer_id) FILTER (WHERE period = 'previous') AS pc
  FROM labelled)
SELECT CAST(cur AS DOUBLE) AS current_revenue, CAST(prev AS DOUBLE) AS previous_month_revenue,
       CAST(ly AS DOUBLE) AS last_year_revenue, CAST(co AS BIGINT) AS current_orders,
       CAST(po AS BIGINT) AS previous_orders, CAST(cc AS BIGINT) AS current_customers,
       CAST(pc AS BIGINT) AS previous_customers,
       {_pct_sql('cur - prev', 'prev')} AS mom_revenue_growth, {_pct_sql('cur - ly', 'ly')} AS yoy_revenue_growth,
       {_pct_sql('co - po', 'po')} AS mom_order_growth, {_pct_sql('cc - pc', 'pc')} AS mom_customer_growth
FROM g"""

REGIONAL_PERFORMANCE_SQL = "WITH " + _PERIODS_SQL + f""", cur AS (
  SELECT region, coalesce(sum(amount), 0) AS rev, coalesce(sum(cost), 0) AS cost, count(sale_id) AS orders,
         count(DISTINCT customer_id) AS customers
  FROM c WHERE region IS NOT NULL GROUP BY region),
prev AS (SELECT region, coalesce(sum(amount), 0) AS prev FROM labelled WHERE period = 'previous' AND region IS NOT NULL GROUP BY region)
SELECT region, CAST(rev AS DOUBLE) AS total_revenue, CAST(cost AS DOUBLE) AS total_cost,
       CAST(orders AS BIGINT) AS total_orders, CAST(customers AS BIGINT) AS total_customers,
       CAST(prev AS DOUBLE) AS previous_revenue, {_pct_sql('rev - cost', 'rev')} AS margin_pct,
       {_ratio_sql('rev', 'orders')} AS avg_order_value, {_pct_sql('rev', 'sum(rev) OVER ()')} AS revenue_share,
       {_pct_sql('rev - prev', 'prev')} AS mom_growth
FROM cur LEFT JOIN prev USING (region)"""

_REP_SQL = f"""r AS (
  SELECT sales_rep, count(sale_id) AS deals, coalesce(sum(amount), 0) AS rev, coalesce(sum(cost), 0) AS cost,
         count(DISTINCT customer_id) AS customers
  FROM c WHERE sales_rep IS NOT NULL GROUP BY sales_rep),
perf AS (
  SELECT sales_rep, CAST(deals AS BIGINT) AS deals_closed, CAST(rev AS DOUBLE) AS total_revenue,
         CAST(cost AS DOUBLE) AS total_cost, CAST(customers AS BIGINT) AS unique_customers,
         {_pct_sql('rev - cost', 'rev')} AS margin_pct, {_ratio_sql('rev', 'deals')} AS avg_deal_size,
         {_ratio_sql('deals', 'customers')} AS deals_per_customer,
         CAST(rank() OVER (ORDER BY rev DESC) AS BIGINT) AS revenue_rank
  FROM r)
"""

REP_PERFORMANCE_SQL = "WITH " + _PERIODS_SQL + ", " + _REP_SQL + "SELECT * FROM perf"

TOP_REPS_SQL = (
    "WITH " + _PERIODS_SQL + ", " + _REP_SQL
    + "SELECT * EXCLUDE (total_cost) FROM perf ORDER BY total_revenue DESC, sales_rep LIMIT 10"
)

REP_REVENUE_SHARE_SQL = "WITH " + _PERIODS_SQL + f""", r AS (
  SELECT sales_rep, coalesce(sum(amount), 0) AS rev FROM c WHERE sales_rep IS NOT NULL GROUP BY sales_rep)
SELECT sales_rep, CAST(rev AS DOUBLE) AS total_revenue, {_pct_sql('rev', 'sum(rev) OVER ()')} AS revenue_share FROM r"""

REP_MONTH_OVER_MONTH_SQL = "WITH " + _PERIODS_SQL + f""", cur AS (
  SELECT sales_rep, coalesce(sum(amount), 0) AS rev FROM c WHERE sales_rep IS NOT NULL GROUP BY sales_rep),
prev AS (SELECT sales_rep, coalesce(sum(amount), 0) AS prev FROM labelled WHERE period = 'previous' AND sales_rep IS NOT NULL GROUP BY sales_rep)
SELECT sales_rep, CAST(rev AS DOUBLE) AS total_revenue, CAST(prev AS DOUBLE) AS previous_revenue,
       {_pct_sql('rev - prev', 'prev')} AS mom_growth
FROM cur LEFT JOIN prev USING (sales_rep)"""

_CATEGORY_SQL = """k AS (
  SELECT p.category, c.* FROM c JOIN products p ON c.product_id = p.product_id WHERE p.category IS NOT NULL)
"""

CATEGORY_PERFORMANCE_SQL = "WITH " + _PERIODS_SQL + ", " + _CATEGORY_SQL + f""", a AS (
  SELECT category, count(sale_id) AS units, coalesce(sum(amount), 0) AS rev, coalesce(sum(cost), 0) AS cost,
         count(DISTINCT customer_id) AS customers
  FROM k GROUP BY category)
SELECT category, CAST(units AS BIGINT) AS units_sold, CAST(rev AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost,
       CAST(customers AS BIGINT) AS customers, {_pct_sql('rev - cost', 'rev')} AS margin_pct,
       {_ratio_sql('rev', 'units')} AS avg_unit_price, {_pct_sql('rev', 'sum(rev) OVER ()')} AS revenue_contribution
FROM a"""

CATEGORY_REVENUE_RANK_SQL = "WITH " + _PERIODS_SQL + ", " + _CATEGORY_SQL + """, a AS (
  SELECT category, coalesce(sum(amount), 0) AS rev FROM k GROUP BY category)
SELECT category, CAST(rev AS DOUBLE) AS revenue, CAST(rank() OVER (ORDER BY rev DESC) AS BIGINT) AS revenue_rank FROM a"""

EXECUTIVE_SUMMARY_SQL = "WITH " + _PERIODS_SQL + f""", e AS (
  SELECT coalesce(sum(amount), 0) AS rev, coalesce(sum(cost), 0) AS cost, count(*) AS orders,
         avg(amount) AS mean, count(DISTINCT customer_id) AS customers, count(DISTINCT CAST(sale_date AS DATE)) AS days
  FROM c)
SELECT {_r2_sql('rev')} AS total_revenue, {_r2_sql('rev - cost')} AS gross_profit,
       {_pct_sql('rev - cost', 'rev')} AS gross_margin_pct, CAST(orders AS BIGINT) AS total_orders,
       {_r2_sql('mean')} AS avg_order_value, CAST(customers AS BIGINT) AS total_customers,
       {_ratio_sql('rev', 'customers')} AS customer_lifetime_value, {_ratio_sql('orders', 'customers')} AS orders_per_customer,
       {_ratio_sql('rev', 'days')} AS avg_daily_revenue, {_ratio_sql('orders', 'days')} AS avg_daily_orders
FROM e"""

DAILY_REVENUE_SQL = "WITH " + _PERIODS_SQL + """
SELECT CAST(sale_date AS DATE) AS sale_date, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM c GROUP BY 1 ORDER BY 1"""

SALES_WITH_CATEGORY_SQL = """
SELECT s.*, p.category FROM sale_records s LEFT JOIN products p ON s.product_id = p.product_id"""

MONTHLY_REGION_TREND_SQL = f"""
WITH a AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, region, coalesce(sum(amount), 0) AS rev,
         count(sale_id) AS orders
  FROM sale_records WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT a.month, a.region, CAST(a.rev AS DOUBLE) AS revenue, CAST(a.orders AS BIGINT) AS orders,
       CAST(b.rev AS DOUBLE) AS previous_revenue, {_pct_sql('a.rev - b.rev', 'b.rev')} AS mom_growth
FROM a LEFT JOIN a b ON a.region = b.region AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

MONTHLY_REP_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sales_rep, CAST(count(sale_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS cost,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM sale_records WHERE sales_rep IS NOT NULL GROUP BY 1, 2"""

CORE_METRICS_LONG_SQL = f"""
WITH k AS ({MONTHLY_CORE_METRICS_SQL})
, w AS (SELECT CAST(total_orders AS DOUBLE) AS total_orders, total_revenue, total_cost, gross_profit,
        CAST(unique_customers AS DOUBLE) AS unique_customers, CAST(active_reps AS DOUBLE) AS active_reps,
        gross_margin_pct, avg_order_value, revenue_per_customer FROM k)
SELECT metric, value FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN (total_orders, total_revenue, total_cost,
  gross_profit, unique_customers, active_reps, gross_margin_pct, avg_order_value, revenue_per_customer))"""

SALE_AMOUNT_PERCENTILES_BY_REGION_SQL = """
WITH v AS (
  SELECT region, list_sort(list(CAST(amount * 100 AS BIGINT))) AS cents, count(*) AS n
  FROM sale_records WHERE region IS NOT NULL AND amount IS NOT NULL GROUP BY region),
q AS (
  SELECT region, cents, p, (n - 1) * p AS pos FROM v,
         (VALUES ('conservative', 0.25), ('expected', 0.5), ('aggressive', 0.9)) t(name, p)),
i AS (
  SELECT region, p, CAST(cents[CAST(floor(pos) AS BIGINT) + 1] AS DECIMAL(38, 10)) AS lo,
         CAST(cents[CAST(ceil(pos) AS BIGINT) + 1] AS DECIMAL(38, 10)) AS hi,
         CAST(pos - floor(pos) AS DECIMAL(38, 10)) AS t
  FROM q),
e AS (SELECT region, p, lo + (hi - lo) * t AS y FROM i),
r AS (
  SELECT region, p,
         CASE WHEN y - floor(y) > 0.5 THEN floor(y) + 1
              WHEN y - floor(y) < 0.5 THEN floor(y)
              WHEN CAST(floor(y) AS BIGINT) % 2 = 0 THEN floor(y) ELSE floor(y) + 1 END / 100 AS v
  FROM e)
SELECT region,
       CAST(max(v) FILTER (WHERE p = 0.25) AS DOUBLE) AS conservative,
       CAST(max(v) FILTER (WHERE p = 0.5) AS DOUBLE) AS expected,
       CAST(max(v) FILTER (WHERE p = 0.9) AS DOUBLE) AS aggressive
FROM r GROUP BY region"""

SALE_AMOUNT_HISTOGRAM_BY_REGION_SQL = """
WITH v AS (SELECT region, CAST(amount AS DOUBLE) AS v FROM sale_records WHERE region IS NOT NULL AND amount IS NOT NULL),
b AS (
  SELECT region, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v GROUP BY region),
w AS (SELECT region, lo, (hi - lo) / 40.0 AS w FROM b),
c AS (
  SELECT v.region, least(CAST(floor((v.v - w.lo) / w.w) AS BIGINT) + 1, 40) AS bin, count(*) AS n
  FROM v JOIN w USING (region) GROUP BY 1, 2)
SELECT w.region, CAST(g.bin AS INTEGER) AS bin, w.lo + (g.bin - 1) * w.w AS bin_start, w.lo + g.bin * w.w AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS frequency
FROM w CROSS JOIN range(1, 41) g(bin) LEFT JOIN c ON c.region = w.region AND c.bin = g.bin"""

SALE_AMOUNT_DENSITY_BY_REGION_SQL = "WITH " + _PERIODS_SQL + """, v AS (
  SELECT region, CAST(amount AS DOUBLE) AS v FROM c WHERE region IS NOT NULL AND amount IS NOT NULL),
s AS (
  SELECT region, count(*) AS n, min(v) AS a, max(v) AS b, stddev_samp(v) AS s FROM v GROUP BY region
  HAVING count(*) >= 2 AND stddev_samp(v) > 0),
h AS (SELECT *, s * pow(CAST(n AS DOUBLE), -0.2) AS h FROM s),
g AS (SELECT h.*, p.point, a + (p.point - 1) * (b - a) / 199.0 AS x FROM h CROSS JOIN range(1, 201) p(point)),
k AS (SELECT g.region, g.point, g.x, g.n, g.h, g.a, g.b, sum(exp(-pow((g.x - v.v) / g.h, 2) / 2)) AS ks
      FROM g JOIN v USING (region) GROUP BY ALL)
SELECT region, CAST(point AS INTEGER) AS point, x, ks / (n * h * sqrt(2 * pi())) AS density,
       ks / (n * h * sqrt(2 * pi())) * n * (b - a) / 40.0 AS scaled_count
FROM k"""

REP_MONTHLY_RANK_HISTORY_SQL = """
WITH a AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sales_rep, coalesce(sum(amount), 0) AS rev,
         count(sale_id) AS deals
  FROM sale_records WHERE sales_rep IS NOT NULL GROUP BY 1, 2)
SELECT month, sales_rep, CAST(rev AS DOUBLE) AS total_revenue, CAST(deals AS BIGINT) AS deals_closed,
       CAST(rank() OVER (PARTITION BY month ORDER BY rev DESC) AS BIGINT) AS revenue_rank
FROM a"""

REGION_CATEGORY_REVENUE_SQL = "WITH " + _PERIODS_SQL + f""", k AS (
  SELECT c.region, p.category, c.amount, c.cost, c.sale_id
  FROM c JOIN products p ON c.product_id = p.product_id
  WHERE c.region IS NOT NULL AND p.category IS NOT NULL),
a AS (SELECT region, category, coalesce(sum(amount), 0) AS rev, coalesce(sum(cost), 0) AS cost, count(sale_id) AS units
      FROM k GROUP BY 1, 2)
SELECT region, category, CAST(units AS BIGINT) AS units_sold, CAST(rev AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost,
       {_pct_sql('rev - cost', 'rev')} AS margin_pct
FROM a"""
