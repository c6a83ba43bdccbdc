"""Customer cleaning: a plain-Python version of every rule, hand-sized cases, invariants."""

from __future__ import annotations

import datetime as dt
import unicodedata

import duckdb
import pytest
from pyspark.sql import Row

from salesops.operators import customers as ops
from salesops.plans import customers as plans
from salesops.sources.schemas import RAW_CUSTOMERS

AS_OF = dt.datetime(2024, 7, 1)


# Plain-Python statement of the cleaning rules, row by row.


def py_strip(s):
    return None if s is None else s.strip()


def py_title(s):
    if s is None:
        return None
    out, prev_letter = [], False
    for ch in s:
        is_letter = unicodedata.category(ch).startswith("L")
        out.append(ch.title() if is_letter and not prev_letter else ch.lower())
        prev_letter = is_letter
    return "".join(out)


def py_parse(s):
    if s is None:
        return None
    for fmt, size in (("%Y-%m-%d", 10), ("%Y-%m-%d %H:%M:%S", 19)):
        if len(s) == size and s.isascii():
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


def py_days(t):
    if t is None:
        return None
    return (AS_OF - t) // dt.timedelta(days=1)


def py_clean(rows):
    firsts = {}
    for r in sorted(rows, key=lambda r: r["row_seq"]):
        firsts.setdefault((r["customer_id"], r["email"]), r)
    out = []
    for r in firsts.values():
        first, last = py_title(py_strip(r["first_name"])), py_title(py_strip(r["last_name"]))
        email = None if r["email"] is None else py_strip(r["email"]).lower()
        phone = py_strip(r["phone"])
        city = py_title(py_strip(r["city"]))
        phone = "Not provided!" if phone is None else phone
        city = "Unknown!" if city is None else city
        age = r["age"]
        if email is None or "@" not in email or age is None or not (0 <= age <= 120):
            continue
        reg = py_parse(r["registration_date"])
        full = None if first is None or last is None else f"{first} {last}"
        flag = "Incomplete" if phone == "Not provided!" or city == "Unknown!" else "Complete"
        out.append(
            (r["row_seq"], r["customer_id"], first, last, email, phone, city, age, reg, full, py_days(reg), flag)
        )
    return sorted(out)


def raw_rows(data_dir):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/raw_customers.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_clean_customers_matches_python_rules(spark, test_data_dir, sample):
    data_dir = f"{test_data_dir}/{sample}"
    expected = py_clean(raw_rows(data_dir))
    got = sorted(tuple(r) for r in plans.clean_customers(spark, data_dir).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == e


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_standardize_text_matches_python_rules(spark, test_data_dir, sample):
    data_dir = f"{test_data_dir}/{sample}"
    expected = sorted(
        (
            r["row_seq"],
            py_title(py_strip(r["first_name"])),
            py_title(py_strip(r["last_name"])),
            None if r["email"] is None else py_strip(r["email"]).lower(),
            py_strip(r["phone"]),
            py_title(py_strip(r["city"])),
        )
        for r in raw_rows(data_dir)
    )
    got = sorted(tuple(r) for r in plans.standardize_customer_text(spark, data_dir).collect())
    assert got == expected


def test_standardize_is_idempotent(spark, sf001):
    once = plans.standardize_customer_text(spark, sf001)
    twice = ops.standardize_text(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_full_names_match_python_rules(spark, sf001):
    expected = sorted(
        (
            r["row_seq"],
            None
            if r["first_name"] is None or r["last_name"] is None
            else f"{py_title(py_strip(r['first_name']))} {py_title(py_strip(r['last_name']))}",
        )
        for r in raw_rows(sf001)
    )
    assert sorted(tuple(r) for r in plans.customer_full_names(spark, sf001).collect()) == expected


def test_null_counts_after_fill_match_python(spark, sf001):
    firsts = {}
    for r in sorted(raw_rows(sf001), key=lambda r: r["row_seq"]):
        firsts.setdefault((r["customer_id"], r["email"]), r)
    expected = {c: sum(1 for r in firsts.values() if r[c] is None) for c in ops.DATA_COLUMNS}
    expected["phone"] = expected["city"] = 0
    got = {r.column_name: r.null_count for r in plans.null_counts_after_fill(spark, sf001).collect()}
    assert got == expected


def test_distribution_summary_and_preview_agree_with_clean_table(spark, sf001):
    clean = plans.clean_customers_frame(spark, sf001).collect()
    dist = plans.quality_flag_distribution(spark, sf001).collect()
    assert sum(r["count"] for r in dist) == len(clean)
    assert [r["count"] for r in dist] == sorted((r["count"] for r in dist), reverse=True)
    summary = plans.cleaning_summary(spark, sf001).first()
    assert summary.clean_records == len(clean)
    assert summary.original_records == summary.clean_records + summary.records_removed
    preview = plans.clean_customers_preview(spark, sf001).collect()
    assert [r.row_seq for r in preview] == sorted(r.row_seq for r in clean)[:12]


def test_quarantine_and_clean_cover_every_deduplicated_line(spark, sf001):
    dedup = {r.row_seq for r in plans.dedup_customers(spark, sf001).collect()}
    clean = {r.row_seq for r in plans.clean_customers_frame(spark, sf001).collect()}
    quarantined = {r.row_seq for r in plans.quarantine_invalid_customers(spark, sf001).collect()}
    assert clean.isdisjoint(quarantined)
    assert clean | quarantined == dedup


def _hand_customers(spark):
    # Customer lines made up for the test, with deliberately dirty values.
    rows = [
        (1, 1, "  anne-marie ", "o'neil", "Ann@Example.com", " 555-1 ", "new york", 30.0, "2024-05-01"),
        (2, 1, "  anne-marie ", "o'neil", "Ann@Example.com", " 555-1 ", "new york", 30.0, "2024-05-01"),
        (3, 1, "Anne", "O'Neil", "ann@example.com", None, "rome", 0.0, "2024-07-02"),
        (4, 2, "bob", "LEE", "bob.example.com", "555-2", "oslo", 40.0, "2024-01-01"),
        (5, 3, "cy", "ng", None, "555-3", "oslo", 121.0, "2024-01-01"),
        (6, 4, "di", "wu", "di@example.com", "555-4", None, None, "2024-01-01"),
        (7, 5, None, "fox", "@", "  ", "oslo", 120.0, "not a date"),
        (8, None, " ǆenan\t", "VAN DYKE", None, None, "", -1.0, "2023-02-30"),
        (9, None, "x", "y", None, None, "", 5.0, "2024-06-30 23:59:59"),
    ]
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def test_hand_sized_cleaning_cases(spark):
    raw = _hand_customers(spark)
    audit = ops.quality_audit(raw).first()
    assert audit == Row(total_record=9, duplicate_rows=1, invalid_emails=4, invalid_ages=2)
    clean = {r.row_seq: r for r in ops.clean_customers(raw, AS_OF).collect()}
    assert sorted(clean) == [1, 3, 7]
    assert clean[1].full_name == "Anne-Marie O'Neil" and clean[1].days_since_registration == 61
    assert clean[1].data_quality_flag == "Complete"
    assert clean[3].full_name == "Anne O'Neil" and clean[3].days_since_registration == -1
    assert clean[3].data_quality_flag == "Incomplete" and clean[3].phone == "Not provided!"
    assert clean[7].full_name is None and clean[7].days_since_registration is None
    assert clean[7].phone == "" and clean[7].data_quality_flag == "Complete"
    summary = ops.cleaning_summary(raw).first()
    assert (summary.duplicates_removed, summary.invalid_removed, summary.clean_records) == (2, 4, 3)
    std = {r.row_seq: r for r in ops.standardize_text(raw).collect()}
    assert std[8].first_name == "ǅenan" and std[8].last_name == "Van Dyke" and std[8].city == ""
    reasons = {r.row_seq: r.reason for r in ops.quarantine_invalid(raw).collect()}
    assert reasons == {4: "email", 5: "email_and_age", 6: "age", 8: "email_and_age"}


def test_days_since_registration_boundaries(spark):
    rows = [
        (1, 1, None, None, None, None, None, None, "2024-06-30 00:00:01"),
        (2, 1, None, None, None, None, None, None, "2024-07-01 00:00:01"),
        (3, 1, None, None, None, None, None, None, "2024-07-01"),
        (4, 1, None, None, None, None, None, None, "07/01/2024"),
        (5, 1, None, None, None, None, None, None, "0000-00-00"),
        (6, 1, None, None, None, None, None, None, ""),
        (7, 1, None, None, None, None, None, None, "1900-03-01 12:00:00"),
    ]
    df = ops.add_days_since(ops.parse_registration_dates(spark.createDataFrame(rows, RAW_CUSTOMERS)), AS_OF)
    got = {r.row_seq: r.days_since_registration for r in df.collect()}
    expected = {1: 0, 2: -1, 3: 0, 4: None, 5: None, 6: None, 7: py_days(dt.datetime(1900, 3, 1, 12))}
    assert got == expected


def test_dedup_keeps_first_line_under_any_partitioning(spark, sf001):
    from salesops.sources import tables

    raw = tables.raw_customers(spark, sf001)
    a = sorted(ops.dedup_keep_first(raw).collect())
    b = sorted(ops.dedup_keep_first(raw.repartition(7, "first_name")).collect())
    assert a == b


def test_parse_timestamps_raise_and_coerce(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("02/01/2024",), (None,)], "t string")
    coerced = [r.t for r in ops.parse_timestamps(df, "t", errors="coerce").collect()]
    assert coerced == [dt.datetime(2024, 1, 2, 3, 4, 5), None, None]
    with_fmt = [r.t for r in ops.parse_timestamps(df, "t", fmt="dd/MM/yyyy", errors="coerce").collect()]
    assert with_fmt == [None, dt.datetime(2024, 1, 2), None]
    with pytest.raises(Exception):
        ops.parse_timestamps(df, "t").collect()


def test_a_year_or_month_alone_is_no_timestamp(spark):
    df = spark.createDataFrame([("2024",), ("2024-05",), ("2024-05-06",), ("2024-05-06T07:08:09.5",), ("2024-05-06 07:08:09+01:00",)], "t string")
    got = [r.t for r in ops.parse_timestamps(df, "t", errors="coerce").collect()]
    assert got == [None, None, dt.datetime(2024, 5, 6), dt.datetime(2024, 5, 6, 7, 8, 9, 500_000), None]
