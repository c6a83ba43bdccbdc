"""Funnel and sales reports on hand-sized inputs where every number is worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesops.operators import funnel as fops
from salesops.operators import sales as sops
from salesops.sources.schemas import PRODUCTS, SALE_RECORDS, USER_EVENTS

T = dt.datetime


def _events(spark):
    # Events made up for the test.
    rows = [
        (1, 1, "s1", T(2024, 3, 1, 12, 0), "page_view", "email", None),
        (2, 1, "s1", T(2024, 3, 1, 12, 10), "add_to_cart", "email", None),
        (3, 1, "s1", T(2024, 3, 1, 12, 15), "checkout_start", "email", None),
        (4, 1, "s1", T(2024, 3, 1, 12, 20), "payment_info", "email", None),
        (5, 1, "s1", T(2024, 3, 1, 12, 30), "purchase", "email", Decimal("100")),
        (6, 2, "s2", T(2024, 3, 1, 11, 59), "page_view", "ads", None),
        (7, 2, "s2", T(2024, 3, 10, 9, 0), "purchase", "ads", Decimal("50")),
        (8, 3, "s3", T(2024, 3, 20, 10, 0), "add_to_cart", "social", None),
        (9, 3, "s3", T(2024, 3, 20, 10, 5), "page_view", "social", None),
        (10, 4, "s4", T(2024, 3, 31, 11, 0), "purchase", None, None),
        (11, 4, "s4", T(2024, 3, 31, 12, 0), "page_view", None, None),
        (12, None, "s5", T(2024, 3, 31, 12, 0), "purchase", "email", Decimal("7")),
        (13, 5, "s6", None, "purchase", "email", Decimal("1000")),
        (14, 5, "s6", T(2024, 3, 30, 0, 0), "checkout_stat", "Email", None),
        (14, 5, "s6", T(2024, 3, 30, 0, 0), "checkout_stat", "Email", None),
    ]
    return spark.createDataFrame([(*r[:6], "/", r[6], T(2024, 4, 1)) for r in rows], USER_EVENTS)


def test_trailing_window_bound_is_inclusive(spark):
    w = fops.trailing_window(_events(spark))
    kept = sorted(r.event_id for r in w.collect())
    assert 6 not in kept and 1 in kept and 13 not in kept
    assert kept.count(14) == 2


def test_funnel_counts_rates_and_drop_off(spark):
    w = fops.trailing_window(_events(spark))
    conv = fops.funnel_conversion(w).first()
    assert (conv.stage1_views, conv.stage2_cart, conv.stage3_checkout, conv.stage4_payment, conv.stage5_purchase) == (
        3, 2, 1, 1, 3,
    )
    assert (conv.view_to_cart_rate, conv.cart_to_checkout_rate, conv.checkout_to_payment_rate) == (66.67, 50.0, 100.0)
    assert (conv.payment_to_purchase_rate, conv.overall_conversion_rate) == (300.0, 100.0)
    drops = {r.stage_transition: (r.users_dropped, r.drop_off_rate) for r in fops.funnel_drop_off(w).collect()}
    assert drops == {
        "View to Cart": (1, 33.33),
        "Cart to Checkout": (1, 50.0),
        "Checkout to Payment": (0, 0.0),
        "Payment to Purchase": (-2, -200.0),
    }


def test_funnel_by_source_and_revenue(spark):
    w = fops.trailing_window(_events(spark))
    by = {r.traffic_source: r for r in fops.funnel_by_source(w).collect()}
    assert set(by) == {"ads", "email", "social", "Email"}
    assert (by["ads"].views, by["ads"].carts, by["ads"].purchases) == (0, 0, 1)
    assert by["ads"].cart_conversion_rate is None and by["ads"].cart_to_purchase_rate is None
    assert (by["email"].views, by["email"].carts, by["email"].purchases) == (1, 1, 1)
    assert (by["social"].views, by["social"].carts, by["social"].purchases) == (1, 1, 0)
    assert (by["Email"].views, by["Email"].purchases) == (0, 0)
    rev = fops.revenue_funnel(w).first()
    assert (rev.total_visitors, rev.total_buyers, rev.conversion_rate) == (3, 3, 100.0)
    assert (rev.total_revenue, rev.avg_order_value, rev.revenue_per_buyer) == (157.0, 52.33, 52.33)
    shares = {r.traffic_source: (r.revenue, r.revenue_share) for r in fops.revenue_by_source(w).collect()}
    assert shares == {"email": (107.0, 68.2), "ads": (50.0, 31.8)}


def test_journeys_keep_negative_durations(spark):
    w = fops.trailing_window(_events(spark))
    j = {r.user_id: r for r in fops.user_journeys(w).collect()}
    assert sorted(j) == [1, 2, 4]
    assert j[1].view_to_cart_minutes == 10.0 and j[1].total_journey_minutes == 30.0
    assert j[4].total_journey_minutes == -60.0 and j[4].cart_time is None
    summary = fops.time_to_conversion(w).first()
    assert summary.converted_users == 3
    assert summary.avg_view_to_cart_minutes == 10.0
    assert summary.avg_cart_to_purchase_minutes == 20.0
    assert summary.avg_total_journey_minutes == -15.0


def test_empty_window_gives_zero_counts_and_null_rates(spark):
    w = fops.trailing_window(_events(spark).where("event_type = 'search'"))
    conv = fops.funnel_conversion(w).first()
    assert conv.stage1_views == 0 and conv.view_to_cart_rate is None
    assert fops.revenue_funnel(w).first().total_revenue == 0.0


def _sales(spark):
    # Order lines made up for the test.
    rows = [
        ("1", T(2023, 3, 15), 1, 1, "A", "North", "200", "100"),
        ("2", T(2024, 2, 29, 23, 59), 1, 1, "A", "North", "250", "150"),
        ("3", T(2024, 3, 1), 1, 1, "A", "North", "100", "60"),
        ("4", T(2024, 3, 1), 2, 2, "A", "North", "100", "40"),
        ("5", T(2024, 3, 10), 2, 2, "B", "South", "200", "150"),
        ("6", T(2024, 3, 10), 3, 9, "C", None, "100", "50"),
        (None, T(2024, 3, 11), None, None, "D", "East", None, None),
    ]
    typed = [(*r[:6], Decimal(r[6]) if r[6] else None, Decimal(r[7]) if r[7] else None) for r in rows]
    sales = spark.createDataFrame(typed, SALE_RECORDS)
    catalog = spark.createDataFrame([(1, "p1", "Tools", None), (2, "p2", "Toys", None), (2, "p2", "Toys2", None)], PRODUCTS)
    return sales, catalog


def test_core_and_growth_metrics(spark):
    sales, _ = _sales(spark)
    current = sops.current_month(sales)
    core = sops.core_metrics(current).first()
    assert (core.total_orders, core.total_revenue, core.total_cost) == (5, 500.0, 300.0)
    assert (core.gross_margin_pct, core.avg_order_value, core.unique_customers, core.active_reps) == (40.0, 100.0, 3, 4)
    g = sops.growth_metrics(sops.label_periods(sales)).first()
    assert (g.current_revenue, g.previous_month_revenue, g.last_year_revenue) == (500.0, 250.0, 200.0)
    assert (g.mom_revenue_growth, g.yoy_revenue_growth, g.mom_order_growth, g.mom_customer_growth) == (
        100.0, 150.0, 400.0, 200.0,
    )


def test_regions_reps_and_categories(spark):
    sales, catalog = _sales(spark)
    regions = {r.region: r for r in sops.regional_performance(sops.label_periods(sales)).collect()}
    assert set(regions) == {"North", "South", "East"}
    assert (regions["North"].total_revenue, regions["North"].margin_pct, regions["North"].mom_growth) == (200.0, 50.0, -20.0)
    assert regions["South"].previous_revenue is None and regions["South"].revenue_share == 50.0
    assert regions["East"].total_orders == 0 and regions["East"].avg_order_value is None
    current = sops.current_month(sales)
    reps = {r.sales_rep: r.revenue_rank for r in sops.rep_performance(current).collect()}
    assert reps == {"A": 1, "B": 1, "C": 3, "D": 4}
    assert [r.sales_rep for r in sops.top_reps(current, 1).collect()] == ["A"]
    cats = {r.category: (r.units_sold, r.revenue, r.revenue_contribution) for r in sops.category_performance(current, catalog).collect()}
    assert cats == {"Toys": (2, 300.0, 42.86), "Toys2": (2, 300.0, 42.86), "Tools": (1, 100.0, 14.29)}
    ranks = {r.category: r.revenue_rank for r in sops.category_revenue_rank(current, catalog).collect()}
    assert ranks == {"Toys": 1, "Toys2": 1, "Tools": 3}
    joined = sops.attach_category(sales, catalog).collect()
    assert len(joined) == 9


def test_executive_summary_and_daily_revenue(spark):
    sales, _ = _sales(spark)
    current = sops.current_month(sales)
    s = sops.executive_summary(current).first()
    assert (s.total_revenue, s.total_orders, s.avg_order_value, s.total_customers) == (500.0, 5, 125.0, 3)
    assert (s.avg_daily_revenue, s.avg_daily_orders, s.orders_per_customer) == (166.67, 1.67, 1.67)
    daily = [(r.sale_date, r.revenue) for r in sops.daily_revenue(current).collect()]
    assert daily == [(dt.date(2024, 3, 1), 200.0), (dt.date(2024, 3, 10), 300.0), (dt.date(2024, 3, 11), 0.0)]


def test_explicit_month_ends_the_current_period(spark):
    sales, _ = _sales(spark)
    feb = sops.core_metrics(sops.current_month(sales, dt.date(2024, 2, 1))).first()
    assert (feb.total_orders, feb.total_revenue) == (1, 250.0)


def test_monthly_region_trend_skips_gaps(spark):
    sales, _ = _sales(spark)
    trend = {(r.month, r.region): r for r in sops.monthly_region_trend(sales).collect()}
    north_march = trend[(dt.date(2024, 3, 1), "North")]
    assert north_march.previous_revenue == 250.0 and north_march.mom_growth == -20.0
    assert trend[(dt.date(2024, 2, 1), "North")].previous_revenue is None


def test_with_previous_period_joins_one_row_per_key(spark):
    sales, _ = _sales(spark)
    labelled = sops.label_periods(sales)
    current = labelled.where("period = 'current'").groupBy("region").agg(
        sops.sum_or_zero("amount").cast("double").alias("total_revenue")
    ).where("region IS NOT NULL")
    out = {r.region: (r.previous_revenue, r.mom_growth) for r in
           sops.with_previous_period(current, labelled.where("period = 'previous'"), "region").collect()}
    assert out == {"North": (250.0, -20.0), "South": (None, None), "East": (None, None)}


def test_approx_stage_counts_stay_within_five_percent(spark, sf001):
    from salesops.plans import funnel as fplans

    exact = fplans.funnel_stages(spark, sf001).first()
    approx = fplans.approx_funnel_stages(spark, sf001).first()
    for name in exact.asDict():
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]


def test_overview_row_holds_every_funnel_figure(spark):
    w = fops.trailing_window(_events(spark))
    overview = fops.funnel_overview(w).first().asDict()
    assert len(overview) == 29
    expected = {}
    for part in (fops.funnel_conversion(w), fops.time_to_conversion(w), fops.revenue_funnel(w)):
        expected.update(part.first().asDict())
    assert {k: overview[k] for k in expected} == expected
    assert overview["payment_to_purchase_users_dropped"] == -2
    assert overview["view_to_cart_drop_off_rate"] == 33.33


def test_stored_day_sketches_give_the_same_estimates(spark, sf001):
    from salesops.sources import tables as t

    events = t.user_events(spark, sf001)
    direct = fops.approx_funnel_stages(events).first()
    stored = fops.stage_day_sketches(events)
    from_table = fops.approx_funnel_stages(events, day_sketches=stored).first()
    assert direct == from_table


def test_approx_amount_quantiles_stay_within_rank_error(spark, sf001):
    from salesops.plans import sales as splans
    from salesops.sources import tables as t

    got = {r.region: r for r in splans.approx_sale_amount_quantiles(spark, sf001).collect()}
    amounts = {}
    for r in t.sale_records(spark, sf001).where("region IS NOT NULL AND amount IS NOT NULL").collect():
        amounts.setdefault(r.region, []).append(r.amount)
    assert set(got) == set(amounts)
    for region, values in amounts.items():
        values.sort()
        n = len(values)
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == getattr(got[region], col)]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
        assert got[region].p25 <= got[region].p50 <= got[region].p90
