"""Physical plans keep the properties the reports rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re
from salesops.plans import customers as cplans
from salesops.plans import funnel as fplans
from salesops.plans import sales as splans


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_bound_reaches_the_scan_with_pruned_columns(spark, sf001):
    text = plan_text(fplans.funnel_stages(spark, sf001))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(event_date,", text)
    read = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert read == ["struct<user_id:bigint,event_date:timestamp_ntz,event_type:string>"]


def test_month_bounds_reach_the_scan(spark, sf001):
    text = plan_text(splans.monthly_core_metrics(spark, sf001))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(sale_date,", text)
    assert "region" not in re.findall(r"ReadSchema: (struct<[^>]*>)", text)[0]


def test_no_python_in_any_report_plan(spark, sf001):
    reports = [
        cplans.cleaning_summary, cplans.standardize_customer_text, fplans.funnel_by_source,
        fplans.user_journeys, splans.regional_performance, splans.category_performance,
        splans.sale_amount_percentiles_by_region,
    ]
    for report in reports:
        text = plan_text(report(spark, sf001))
        assert not re.search(r"EvalPython|PythonUDF|InPandas", text), report.__name__


def test_deduplication_combines_before_the_shuffle(spark, sf001):
    text = plan_text(cplans.dedup_customers(spark, sf001))
    assert re.search(r"partial_min\(struct", text)


def test_metrics_history_expands_sums_rather_than_lines(spark, sf001):
    text = plan_text(splans.monthly_core_metrics_history(spark, sf001)).split("\n\n")[0]
    below = text[text.index("Expand"):]
    assert "HashAggregate" in below and "Exchange" in below
