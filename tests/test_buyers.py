"""Chances of repeat purchases, unusual days and the clean sales job."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesops.operators import buyers, sales_detail
from salesops.plans import sales_detail as jobs
from salesops.sources import tables
from salesops.sources.schemas import PRODUCTS, SALE_RECORDS


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_chances_are_nearly_as_good_as_knowing_the_outcome_by_group(spark, test_data_dir, sample):
    sales = tables.sale_records(spark, f"{test_data_dir}/{sample}")
    latest = sales.agg(F.max("sale_date")).first()[0]
    chances = buyers.repeat_purchase_chances(sales, latest).cache()
    assert chances.count() == sales.where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert chances.where("score IS NULL OR score <= 0 OR score >= 1 OR test_score <= 0 OR test_score >= 1").isEmpty()
    test = buyers.repeat_purchase_test(chances).first()
    assert test.log_loss <= 0.01 + 1.1 * test.yardstick_log_loss
    # Later sales change no earlier estimate.
    split = latest - dt.timedelta(days=30)
    fewer = sales.where((F.col("sale_date") <= F.lit(split)) | (F.col("sale_date") == F.lit(latest)))
    again = buyers.repeat_purchase_chances(fewer, latest).where("test_score IS NOT NULL").select("customer_id", "test_score")
    assert again.exceptAll(chances.select("customer_id", "test_score")).isEmpty()


def test_chances_without_history(spark):
    none = spark.createDataFrame([], SALE_RECORDS)
    assert buyers.repeat_purchase_chances(none, dt.datetime(2024, 1, 1)).isEmpty()
    one = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), 5, 1, None, None, None, None)], SALE_RECORDS)
    row = buyers.repeat_purchase_chances(one, dt.datetime(2024, 1, 1)).first()
    assert 0 < row.score < 1 and row.test_score is None and row.test_bought is None


def test_one_outlier_is_found_and_moves_no_later_day(spark):
    """Made-up sales: 100 to 106 by weekday, with one day ten times as high."""
    first, odd_day = dt.datetime(2024, 1, 1), 63
    amount = lambda i: 1_000 if i == odd_day else 100 + i % 7 + (i // 7) % 2
    rows = [(str(i), first + dt.timedelta(days=i), 1, 1, None, " North", Decimal(amount(i)), None) for i in range(120)]
    got = {(r.sale_day - first.date()).days: r for r in sales_detail.unusual_days(spark.createDataFrame(rows, SALE_RECORDS)).collect()}
    assert len(got) == 120 and got[0].region == "north"
    assert [i for i in range(120) if got[i].unusual] == [odd_day]
    assert all((got[i].unusual is None) == (i < 56) for i in range(120))


def test_clean_sales_reports_its_counts(spark, odd_dir, scratch):
    paths = jobs.run_clean_sales(spark, odd_dir, scratch)
    counts = {r.metric: r.value for r in spark.read.parquet(paths["summary"]).collect()}
    sales = tables.sale_records(spark, odd_dir)
    assert counts == {
        "original_lines": sales.count(), "clean_lines": sales.distinct().count(),
        "repeated_lines_removed": sales.count() - sales.distinct().count(),
    }


def test_cube_shuffles_customers_once(spark):
    day, one, two = dt.datetime(2024, 5, 3), Decimal("1.00"), Decimal("2.00")
    sales = [("a", day, 1, 7, "Ann", "N", two, one), ("b", day, 1, 7, "Bo", "N", two, one), ("c", day, None, 7, None, "N", two, one), ("d", day, 2, 8, "Ann", None, two, one)]
    products = [(7, "x", "Toys", one), (7, "x", "Toys", one), (7, "y", "Games", one), (8, "z", None, one)]
    cube = sales_detail.sales_cube(spark.createDataFrame(sales, SALE_RECORDS), spark.createDataFrame(products, PRODUCTS))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "customer_id" in line for line in plan.splitlines()) == 1
    got = {(r.region, r.sales_rep, r.category): (r.orders, r.customers, r.revenue) for r in cube.collect()}
    assert got[None, None, None] == (4, 2, 8) and got["N", None, None] == (3, 1, 6) and got[None, "Ann", None] == (2, 2, 4)
    assert got[None, None, "Toys"] == (6, 1, 12) and got["N", "Bo", "Games"] == (1, 1, 2) and len(got) == 18
