"""People behind customer lines, held against a plain union of sets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from salesops.operators.identity import identity_groups, point_at_first
from salesops.operators.lookup import lookup
from salesops.sources import tables


def people(lines: list[tuple]) -> dict[int, int]:
    """The smallest row_seq of each line's group."""
    leader = {r: r for r, _, _ in lines}

    def find(r):
        while leader[r] != r:
            r = leader[r]
        return r

    first = {}
    for row, customer, email in lines:
        address = None if email is None else email.strip().lower()
        if address is not None and not (address[1:-1].count("@")):
            address = None
        for key in (("id", customer), ("address", address)):
            if key[1] is not None:
                a, b = find(row), find(first.setdefault(key, row))
                leader[max(a, b)] = min(a, b)
    return {r: find(r) for r in leader}


def check(spark, lines, heavy):
    table = spark.createDataFrame(lines, "row_seq long, customer_id long, email string")
    got = {r.row_seq: (r.person_id, r.group_lines) for r in identity_groups(table, heavy).collect()}
    expected = people(lines)
    sizes = Counter(expected.values())
    assert got == {row: (person, sizes[person]) for row, person in expected.items()}


def test_long_chains_and_common_keys(spark):
    rng = random.Random(3)
    chain = [(i, i // 2, f"c{(i + 1) // 2}@example.org") for i in range(120)]  # each line shares a key with the next
    order = list(range(1_000, 1_120))
    rng.shuffle(order)
    chain = [(row, *rest) for row, (_, *rest) in zip(order, chain)]
    shared = [(2_000 + i, 500 + i, " Info@Example.org\t" if i % 2 else "info@example.org") for i in range(60)]
    odd = [(3_000, None, None), (3_001, None, "@"), (3_002, None, "N/A"), (3_003, 900, "@"), (3_004, None, " a@"), (3_005, 900, None), (3_006, None, "a@b"), (3_007, None, "A@B ")]
    check(spark, chain + shared + odd, heavy=10)


def test_no_lines(spark):
    check(spark, [], heavy=10)


@pytest.mark.parametrize("heavy", [3, 1_000_000])
def test_export_lines(spark, odd_dir, heavy):
    lines = [tuple(r) for r in tables.raw_customers(spark, odd_dir).select("row_seq", "customer_id", "email").collect()]
    check(spark, lines, heavy)


def test_random_links_lead_to_the_smallest_number(spark):
    rng = random.Random(9)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    got = {r.a: r.b for r in point_at_first(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = people([(n, None, None) for n in range(300)])
    assert set(expected.values()) == set(range(300))
    leader = dict(expected)
    for _ in range(300):
        for a, b in links:
            leader[a] = leader[b] = min(leader[a], leader[b])
    assert got == {n: least for n, least in leader.items() if n != least}


def test_lookup_gives_one_row_for_each_with_a_known_key(spark):
    rows = spark.createDataFrame([(i, None if i % 10 == 0 else i % 3) for i in range(50)], "n int, k int")
    values = spark.createDataFrame([(0, "a"), (1, "b"), (5, "c")], "k int, v string")
    expected = sorted((i, "ab"[i % 3]) for i in range(50) if i % 10 and i % 3 < 2)
    for heavy in (1, 16, 100):
        assert sorted((r.n, r.v) for r in lookup(rows, values, ["k"], heavy).collect()) == expected
