"""Property checks: text and rounding rules against plain Python, report invariants."""

from __future__ import annotations

import unicodedata

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesops.functions.numeric import r2, round_half_even
from salesops.functions.text import lower_full, strip_unicode, title_case
from salesops.plans import funnel as fplans
from salesops.plans import sales as splans
from salesops.sources import tables

# Letters, separators and spaces that make title case and stripping tricky.
ALPHABET = list("abcXYZ-' .1") + ["\t", " ", " ", "　", "\x1c", "ß", "İ", "Ǆ", "ǆ", "é", "Ω", "ж", "日"]


def py_title(s):
    out, prev_letter = [], False
    for ch in s:
        is_letter = unicodedata.category(ch).startswith("L")
        out.append(ch.title() if is_letter and not prev_letter else ch.lower())
        prev_letter = is_letter
    return "".join(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_strip_title_and_lower_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s",
        strip_unicode("s").alias("stripped"),
        title_case(strip_unicode("s")).alias("titled"),
        lower_full("s").alias("lowered"),
    ).collect()
    for r in rows:
        assert r.stripped == r.s.strip()
        assert r.titled == py_title(r.s.strip())
        assert r.lowered == r.s.lower()


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=1, max_size=50))
def test_rounding_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(r2("x").alias("r")).collect()]
    assert got == [float(v) + 0.0 for v in np.round(np.array(values), 2)]
    one = [r.r for r in df.select(round_half_even("x", 1).alias("r")).collect()]
    assert one == [float(v) + 0.0 for v in np.round(np.array(values), 1)]


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    from salesops.operators import funnel as fops
    from salesops.operators import sales as sops

    events = tables.user_events(spark, sf001)
    sales = tables.sale_records(spark, sf001)
    for reshuffle in (lambda d: d, lambda d: d.repartition(13), lambda d: d.repartition(3, "user_id" if "user_id" in d.columns else "region")):
        w = fops.trailing_window(reshuffle(events))
        assert sorted(fops.funnel_by_source(w).collect()) == sorted(fplans.funnel_by_source(spark, sf001).collect())
        labelled = sops.label_periods(reshuffle(sales))
        assert sops.growth_metrics(labelled).collect() == splans.growth_metrics(spark, sf001).collect()


def test_dashboard_invariants(spark, sf001):
    daily = splans.daily_revenue(spark, sf001).agg(F.sum("revenue")).first()[0]
    core = splans.monthly_core_metrics(spark, sf001).first()
    assert round(daily, 2) == core.total_revenue
    shares = splans.rep_revenue_share(spark, sf001).agg(F.sum("revenue_share")).first()[0]
    assert abs(shares - 100) < 0.01 * splans.rep_revenue_share(spark, sf001).count()
    regions = splans.regional_performance(spark, sf001).agg(F.sum("revenue_share")).first()[0]
    assert abs(regions - 100) < 0.05
    hist = splans.sale_amount_histogram_by_region(spark, sf001).groupBy("region").agg(F.sum("frequency").alias("n"))
    counts = tables.sale_records(spark, sf001).where("region IS NOT NULL AND amount IS NOT NULL").groupBy("region").count()
    assert sorted((r.region, r.n) for r in hist.collect()) == sorted((r.region, r["count"]) for r in counts.collect())
    history = {r.month: r for r in splans.monthly_core_metrics_history(spark, sf001).collect()}
    latest = history[max(history)]
    assert latest.asDict() | {"month": None} == {"month": None, **core.asDict()}


def test_cleaning_accounts_for_every_line(spark, sf001):
    from salesops.plans import customers as cplans

    summary = cplans.cleaning_summary(spark, sf001).first()
    raw = tables.raw_customers(spark, sf001).count()
    dedup = cplans.dedup_customers(spark, sf001).count()
    assert summary.original_records == raw
    assert summary.duplicates_removed == raw - dedup
    assert summary.clean_records == cplans.clean_customers_frame(spark, sf001).count()


# Random event logs made up for the test, checked against a plain-Python funnel.
EVENT_TYPES = ["page_view", "add_to_cart", "checkout_start", "payment_info", "purchase", "search", "checkout_stat"]
event_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),
        st.one_of(st.none(), st.integers(0, 45 * 24)),
        st.sampled_from(EVENT_TYPES),
        st.sampled_from([None, "email", "ads", "Email"]),
        st.one_of(st.none(), st.integers(0, 500)),
    ),
    min_size=1,
    max_size=40,
)


def _py_funnel(rows):
    stamps = [t for _u, t, _e, _s, _a in rows if t is not None]
    if not stamps:
        return None
    bound = max(stamps) - 30 * 24
    window = [r for r in rows if r[1] is not None and r[1] >= bound]
    stages = EVENT_TYPES[:5]
    users = [{u for u, _t, e, _s, _a in window if u is not None and e == s} for s in stages]
    by_source = {}
    for src in {s for _u, _t, _e, s, _a in window if s is not None}:
        def n(stage):
            return len({u for u, _t, e, s, _a in window if u is not None and e == stage and s == src})
        by_source[src] = (n("page_view"), n("add_to_cart"), n("purchase"))
    revenue = sum(a for _u, _t, e, _s, a in window if e == "purchase" and a is not None)
    return [len(x) for x in users], by_source, revenue


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(event_rows)
def test_funnel_matches_a_plain_python_funnel(spark, rows):
    import datetime as dt
    from decimal import Decimal

    from salesops.operators import funnel as fops
    from salesops.sources.schemas import USER_EVENTS

    start = dt.datetime(2024, 1, 1)
    data = [
        (i, u, "s", None if t is None else start + dt.timedelta(hours=t), e, s, "/",
         None if a is None else Decimal(a), start)
        for i, (u, t, e, s, a) in enumerate(rows)
    ]
    w = fops.trailing_window(spark.createDataFrame(data, USER_EVENTS))
    expected = _py_funnel(rows)
    stages = fops.funnel_stages(w).first()
    by_source = {r.traffic_source: (r.views, r.carts, r.purchases) for r in fops.funnel_by_source(w).collect()}
    revenue = fops.revenue_funnel(w).first().total_revenue
    if expected is None:
        assert list(stages) == [0, 0, 0, 0, 0] and by_source == {} and revenue == 0.0
    else:
        assert list(stages) == expected[0]
        assert by_source == expected[1]
        assert revenue == float(expected[2])


# Random order lines made up for the test, checked against plain-Python month rules.
sale_rows = st.lists(
    st.tuples(
        st.integers(0, 430 * 24),
        st.one_of(st.none(), st.integers(1, 5)),
        st.one_of(st.none(), st.integers(-50, 900)),
        st.sampled_from([None, "North", "South"]),
    ),
    min_size=1,
    max_size=40,
)


def _month_index(d):
    return d.year * 12 + d.month - 1


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sale_rows)
def test_period_metrics_match_plain_python(spark, rows):
    import datetime as dt
    from decimal import Decimal

    from salesops.operators import sales as sops
    from salesops.sources.schemas import SALE_RECORDS

    start = dt.datetime(2023, 1, 1)
    data = [
        (str(i), start + dt.timedelta(hours=h), c, 1, "rep", reg, None if a is None else Decimal(a), Decimal(1))
        for i, (h, c, a, reg) in enumerate(rows)
    ]
    sales = spark.createDataFrame(data, SALE_RECORDS)
    latest = _month_index(max(r[1] for r in data))
    period = {latest: "current", latest - 1: "previous", latest - 12: "last_year"}

    def in_period(name):
        return [r for r in data if period.get(_month_index(r[1])) == name]

    def revenue(part):
        return float(sum(r[6] for r in part if r[6] is not None))

    g = sops.growth_metrics(sops.label_periods(sales)).first()
    cur, prev, ly = in_period("current"), in_period("previous"), in_period("last_year")
    assert (g.current_revenue, g.previous_month_revenue, g.last_year_revenue) == (revenue(cur), revenue(prev), revenue(ly))
    assert (g.current_orders, g.previous_orders) == (len(cur), len(prev))
    assert g.current_customers == len({r[2] for r in cur if r[2] is not None})
    regions = {r.region: (r.total_revenue, r.previous_revenue) for r in sops.regional_performance(sops.label_periods(sales)).collect()}
    expected = {}
    for reg in {r[5] for r in cur if r[5] is not None}:
        prev_rows = [r for r in prev if r[5] == reg]
        expected[reg] = (revenue([r for r in cur if r[5] == reg]), revenue(prev_rows) if prev_rows else None)
    assert regions == expected
