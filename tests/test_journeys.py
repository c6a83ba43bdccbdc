"""Ordered funnel, source credit and abandoned carts, held against plain loops over made-up random logs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from salesops.operators import journeys
from salesops.operators.funnel import CART, PURCHASE, STAGES
from salesops.sources.schemas import USER_EVENTS
from salesops.streaming.carts import CartReports

START = dt.datetime(2024, 3, 1, 22, 0)
HOUR = dt.timedelta(hours=1)


def random_log(seed: int, rows: int, users: int, hours: int = 200) -> list[tuple]:
    """Invented events, some of them delivered twice, late, without a user or at one instant."""
    rng = random.Random(seed)
    events = []
    for i in range(rows):
        user = None if rng.random() < 0.03 else rng.choice([1, rng.randrange(users)])
        at = None if rng.random() < 0.02 else START + rng.randrange(hours) * HOUR
        late = rng.choice([0, 0, 0, 1, 30, 71, 72, 73, 200]) * HOUR
        source = rng.choice(["email", "social", "Email", "ads", None])
        amount = rng.choice([None, 5, 12])
        kind = rng.choice([*STAGES, "search", " purchase", None])
        events.append((i, user, f"s{i % 9}", at, kind, source, "/", amount, (at or START) + late))
    return events + rng.choices(events, k=rows // 20)


def as_table(spark, events):
    from decimal import Decimal

    return spark.createDataFrame([(*e[:7], None if e[7] is None else Decimal(e[7]), e[8]) for e in events], USER_EVENTS)


@pytest.mark.parametrize("seed, rows, users, heavy", [(1, 400, 60, 1_000_000), (2, 300, 90, 5), (3, 0, 1, 5)])
def test_users_in_order_agree_with_a_plain_loop(spark, seed, rows, users, heavy):
    events = random_log(seed, rows, users)
    got = journeys.users_in_order(as_table(spark, events), heavy=heavy).orderBy("stage_number").collect()
    reached = {(e[1], e[3]) for e in events if e[4] == STAGES[0] and e[1] is not None and e[3]}
    expected = []
    for number, stage in enumerate(STAGES):
        if number:
            before = defaultdict(list)
            for user, at in reached:
                before[user].append(at)
            reached = {
                (e[1], e[3]) for e in events
                if e[4] == stage and e[3] and any(b <= e[3] <= b + 24 * HOUR for b in before[e[1]])
            }
        expected.append(len({user for user, _ in reached}))
    assert [(r.stage_number, r.stage, r.users) for r in got] == [(i, s, n) for i, (s, n) in enumerate(zip(STAGES, expected), 1)]
    assert got[0].step_rate is None
    if expected[0]:
        assert got[-1].overall_rate == pytest.approx(100 * expected[-1] / expected[0])


def chance_of_sale(paths: list[tuple], without: str | None = None) -> float:
    """The chance to end in a sale, by walking the steps until hardly any weight is left."""
    steps = defaultdict(lambda: defaultdict(int))
    for path in paths:
        for a, b in zip(path, path[1:]):
            steps[a][b] += 1
    at, sold = {"START": 1.0}, 0.0
    for _ in range(3_000):
        now = defaultdict(float)
        for state, weight in at.items():
            total = sum(steps[state].values())
            for target, n in steps[state].items():
                if target == "SALE":
                    sold += weight * n / total
                elif target not in ("LOSS", without):
                    now[target] += weight * n / total
        at = now
    return sold


def test_source_credit_agrees_with_walking_the_steps(spark):
    events = random_log(5, 500, 40)
    got = {r.traffic_source: r for r in journeys.source_revenue_credit(as_table(spark, events)).collect()}
    paths, revenue = [], 0
    by_user = defaultdict(set)
    for e in events:
        if e[1] is not None and e[3] and e[5] is not None:
            by_user[e[1]].add((e[3], e[0], e[5], e[4] == PURCHASE, e[7] or 0))
    for rows in by_user.values():
        path = ["START"]
        for _, _, source, bought, amount in sorted(rows):
            path.append(source)
            if bought:
                revenue += amount
                paths.append((*path, "SALE"))
                path = ["START"]
        if len(path) > 1:
            paths.append((*path, "LOSS"))
    p = chance_of_sale(paths)
    effects = {s: 1 - chance_of_sale(paths, s) / p for s in got}
    assert set(got) == {"email", "social", "Email", "ads"}
    for source, effect in effects.items():
        assert got[source].removal_effect == pytest.approx(effect, rel=1e-6)
        assert got[source].credited_revenue == pytest.approx(revenue * effect / sum(effects.values()), rel=1e-6)


def test_sources_without_purchases_have_no_credit(spark):
    events = [e for e in random_log(6, 60, 9) if e[4] != PURCHASE]
    rows = journeys.source_revenue_credit(as_table(spark, events)).collect()
    assert rows and all(r.removal_effect is None and r.credited_revenue is None for r in rows)


def carts_left_behind(events: list[tuple]) -> set[int]:
    """The carts that a look at the whole log finds abandoned and settled."""
    latest = max(e[8] for e in events)
    counted = {e for e in events if e[1] is not None and e[3] and e[4] in (CART, PURCHASE) and e[8] <= e[3] + 72 * HOUR}
    found = set()
    for e in counted:
        after = [o for o in counted if o[1] == e[1] and e[3] <= o[3] <= e[3] + 24 * HOUR]
        replaced = any(o[4] == PURCHASE or o[3] > e[3] or o[0] > e[0] for o in after)
        if e[4] == CART and not replaced and latest > e[3] + 96 * HOUR:
            found.add(e[0])
    return found


@pytest.mark.parametrize("batches", [1, 4])
def test_each_abandoned_cart_is_reported_once(spark, scratch, batches):
    events = sorted(random_log(7, 500, 50, hours=500), key=lambda e: e[8])
    reports, seen = CartReports(spark, f"{scratch}/carts"), set()
    for i in range(batches):
        arrived = events[len(events) * i // batches : len(events) * (i + 1) // batches]
        reports.take(as_table(spark, arrived), i)
        rows = reports.read().collect()
        now = {r.event_id for r in rows}
        assert len(rows) == len(now) and seen <= now
        assert now == carts_left_behind(events[: len(events) * (i + 1) // batches])
        seen = now
    reports.take(as_table(spark, arrived), batches - 1)  # repeated after a stop
    assert {r.event_id for r in reports.read().collect()} == seen


def test_a_restarted_stream_goes_on_where_it_stopped(spark, scratch):
    events = sorted(random_log(8, 300, 30, hours=400), key=lambda e: e[8])
    reports = CartReports(spark, f"{scratch}/carts")
    for half in (events[:150], events[150:]):
        as_table(spark, half).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        for _ in range(2):
            reports.follow(spark.readStream.schema(USER_EVENTS).parquet(f"{scratch}/feed"))
    assert {r.event_id for r in reports.read().collect()} == carts_left_behind(events)
