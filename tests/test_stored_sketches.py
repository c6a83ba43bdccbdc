"""Answers from stored sketches against exact figures over the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from salesops.plans import funnel, sales
from salesops.sources import tables


def test_amount_percentiles_of_month_and_year(spark, sf001):
    first = sales.stored_amount_percentiles(spark, sf001).toPandas()
    got = sales.stored_amount_percentiles(spark, sf001).toPandas()
    assert len(got) == len(first) and not got.duplicated(["month", "region"]).any()
    rows = tables.sale_records(spark, sf001).select("region", "sale_date", "amount").toPandas().dropna()
    rows["month"] = rows.sale_date.dt.to_period("M")
    assert len(got) == len(rows.drop_duplicates(["month", "region"]))
    for r in got.sample(40, random_state=1).itertuples():
        month = pd.Period(r.month, "M")
        of_region = rows[rows.region == r.region]
        for months, prefix in ((1, ""), (12, "year_")):
            chosen = of_region[(of_region.month <= month) & (of_region.month > month - months)]
            values = np.sort(chosen.amount.astype(float))
            for p, name in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90")):
                ranks = np.flatnonzero(np.isclose(values, float(getattr(r, prefix + name)))) + 1
                assert len(ranks) and abs(ranks - p * len(values)).min() <= 0.01 * len(values) + 1


def test_stage_users_of_day_and_month(spark, sf001):
    got = funnel.stored_stage_users(spark, sf001).toPandas()
    rows = tables.user_events(spark, sf001).select("event_type", "event_date", "user_id").toPandas().dropna()
    rows = rows[rows.event_type.isin(["page_view", "add_to_cart", "checkout_start", "payment_info", "purchase"])]
    rows["day"] = rows.event_date.dt.normalize()
    assert len(got) == len(rows.drop_duplicates(["day", "event_type"]))
    for r in got.sample(40, random_state=1).itertuples():
        day = pd.Timestamp(r.event_day)
        of_stage = rows[rows.event_type == r.event_type]
        for days, estimate in ((1, r.day_users), (30, r.users_30_days)):
            exact = of_stage[(of_stage.day <= day) & (of_stage.day > day - pd.Timedelta(days=days))].user_id.nunique()
            assert abs(estimate - exact) <= 0.05 * exact
