"""CSV in and out, written tables, incremental merges and streaming jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import sorted_rows

from salesops.operators import customers as cops
from salesops.plans import customers as cplans
from salesops.plans import sales as splans
from salesops.plans.customer_batches import CustomerTable
from salesops.sources import csv, tables
from salesops.sources.csv import read_csv_export, read_csv_table, write_csv_table
from salesops.sources.schemas import CLEAN_CUSTOMERS, RAW_CUSTOMERS, SALE_RECORDS, USER_EVENTS
from salesops.streaming import jobs

AS_OF = dt.datetime(2024, 7, 1)


def _write_text(path, name, text):
    import os

    os.makedirs(path, exist_ok=True)
    with open(f"{path}/{name}", "w", encoding="utf-8") as fh:
        fh.write(text)


def test_long_exports_are_cut_into_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "RECORDS_PER_FILE", 2)
    rows = spark.range(1, 6).select("id", F.col("id").cast("string").alias("name")).coalesce(1)
    write_csv_table(rows, f"{scratch}/export")
    back = read_csv_export(spark, f"{scratch}/export", rows.schema)
    assert sorted_rows(back.collect()) == sorted_rows(rows.collect())
    assert back.select(F.input_file_name()).distinct().count() == 3


def test_csv_reader_tokens_quotes_and_file_order(spark, scratch):
    folder = f"{scratch}/customers"
    # CSV text made up for the test: quoting, missing-value tokens and a line break.
    header = "customer_id,first_name,last_name,email,phone,city,age,registration_date\n"
    _write_text(folder, "part-0.csv", header + '1, Ann ,"O""Neil",a@x,N/A,"Oslo, N",30,2024-01-01\n2,NA,b,,,  ,n/a,\n')
    _write_text(folder, "part-1.csv", header + '3,"multi\nline",c,c@x,555,Rome,None,null\n')
    df = read_csv_table(spark, folder, RAW_CUSTOMERS, row_seq="row_seq")
    rows = {r.row_seq: r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].first_name == " Ann " and rows[1].last_name == 'O"Neil' and rows[1].city == "Oslo, N"
    assert rows[1].phone is None and rows[1].age == 30.0
    assert rows[2].first_name is None and rows[2].email is None and rows[2].city == "  " and rows[2].age is None
    assert rows[3].first_name == "multi\nline" and rows[3].customer_id == 3 and rows[3].registration_date is None


def test_csv_reader_fails_on_unreadable_event_time(spark, scratch):
    folder = f"{scratch}/events"
    # An event line made up for the test, with an impossible event time.
    header = ",".join(f.name for f in USER_EVENTS.fields) + "\n"
    _write_text(folder, "part-0.csv", header + "1,2,s,2024-13-45 00:00:00,page_view,email,/,,2024-01-01 00:00:00\n")
    with pytest.raises(Exception, match="event_date"):
        read_csv_table(spark, folder, USER_EVENTS).collect()


def test_csv_round_trip_of_sales_keeps_every_row(spark, sf001, scratch):
    sales = tables.sale_records(spark, sf001)
    path = f"{scratch}/sales_csv"
    write_csv_table(sales.repartition(3), path, drop=())
    back = read_csv_table(spark, path, SALE_RECORDS)
    assert sorted_rows(back.collect()) == sorted_rows(sales.collect())


def test_customer_export_round_trip_and_no_replacement_in_place(spark, sf001, scratch):
    clean = cplans.clean_customers_frame(spark, sf001)
    path = f"{scratch}/export"
    write_csv_table(clean, path)
    with pytest.raises(Exception):
        write_csv_table(clean, path)
    schema = type(CLEAN_CUSTOMERS)([f for f in CLEAN_CUSTOMERS.fields if f.name != "row_seq"])
    back = read_csv_export(spark, path, schema)
    assert "row_seq" not in back.columns
    empty_as_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in clean.drop("row_seq").dtypes]
    assert sorted_rows(back.select(*empty_as_null).collect()) == sorted_rows(
        clean.drop("row_seq").select(*empty_as_null).collect()
    )


def test_export_job_publishes_one_current_export_per_run(spark, sf001):
    from salesops.sources.workspace import job_dir, latest_run

    root = job_dir(spark, "customer_export", sf001)
    first = cplans.export_clean_customers_csv(spark, sf001)
    run_a = latest_run(spark, root)
    second = cplans.export_clean_customers_csv(spark, sf001)
    run_b = latest_run(spark, root)
    assert run_a.run_id < run_b.run_id
    assert sorted_rows(first.collect()) == sorted_rows(second.collect())
    current = read_csv_export(spark, run_b.table("clean_customers_csv"), first.schema)
    assert current.count() == cplans.clean_customers_frame(spark, sf001).count()


def test_upsert_in_batches_equals_cleaning_at_once(spark, sf001, scratch):
    raw = tables.raw_customers(spark, sf001)
    table = CustomerTable(spark, f"{scratch}/table", AS_OF)
    cut = raw.agg(F.percentile("row_seq", 0.5)).first()[0]
    assert table.merge_batch(1, raw.where(F.col("row_seq") <= cut))
    assert table.merge_batch(2, raw.where(F.col("row_seq") > cut))
    assert not table.merge_batch(2, raw.where(F.col("row_seq") > cut))
    expected = sorted(cops.clean_customers(raw, AS_OF).collect())
    assert sorted(table.read().collect()) == expected


def test_upsert_remembers_keys_of_invalid_lines(spark, scratch):
    # Customer lines made up for the test.
    first = spark.createDataFrame([(1, 1, "a", "b", "bad-email", None, None, 20.0, None)], RAW_CUSTOMERS)
    later = spark.createDataFrame([(2, 1, "a", "b", "bad-email", None, None, 20.0, None),
                                   (3, 2, "c", "d", "c@x", None, None, 20.0, None)], RAW_CUSTOMERS)
    table = CustomerTable(spark, f"{scratch}/t", AS_OF)
    table.merge_batch(1, first)
    table.merge_batch(2, later)
    assert [r.row_seq for r in table.read().collect()] == [3]


def test_month_partitioned_rewrite_replaces_only_its_months(spark, scratch):
    root = f"{scratch}/rep_summary"
    rows = [("1", dt.datetime(2024, 1, 5), 1, 1, "A", "N", Decimal("10"), Decimal("1")),
            ("2", dt.datetime(2024, 2, 5), 1, 1, "A", "N", Decimal("20"), Decimal("2"))]
    splans.write_monthly_rep_summary(spark, spark.createDataFrame(rows, SALE_RECORDS), root)
    redo = [("3", dt.datetime(2024, 2, 9), 2, 1, "A", "N", Decimal("5"), Decimal("1"))]
    splans.write_monthly_rep_summary(spark, spark.createDataFrame(redo, SALE_RECORDS), root)
    got = {(str(r.month), r.sales_rep): (r.orders, r.revenue) for r in splans.read_monthly_rep_summary(spark, root).collect()}
    assert got == {("2024-01-01", "A"): (1, Decimal("10.00")), ("2024-02-01", "A"): (1, Decimal("5.00"))}


def _event(event_id, user, day, etype, source, amount, arrived):
    return (event_id, user, "s", dt.datetime(2024, 3, day, 10), etype, source, "/",
            None if amount is None else Decimal(amount), dt.datetime(2024, 3, arrived, 12))


def test_streaming_jobs_count_late_events_once(spark, scratch):
    feed = f"{scratch}/feed"
    batches = [
        [_event(1, 1, 1, "page_view", "email", None, 1), _event(2, 1, 1, "purchase", "email", "10", 1),
         _event(2, 1, 1, "purchase", "email", "10", 1)],
        [_event(3, 2, 2, "page_view", "ads", None, 2), _event(4, 3, 1, "page_view", "ads", None, 3)],
        [_event(5, 1, 1, "page_view", "ads", None, 9), _event(6, 4, 1, "purchase", "Email", None, 9),
         _event(7, None, 1, "page_view", "ads", None, 9)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, USER_EVENTS).coalesce(1).write.mode("append").parquet(feed)
    out = f"{scratch}/stage_users"
    events = jobs.read_stream(spark, feed, USER_EVENTS, files_per_batch=1)
    jobs.run_to_change_log(jobs.daily_stage_users(events), out, "stage_users_test")
    state = jobs.latest_state(spark, out, ["event_day", "event_type"], jobs.daily_stage_users(events).schema)
    got = {(str(r.event_day), r.event_type): r.users for r in state.collect()}
    assert got == {("2024-03-01", "page_view"): 2, ("2024-03-01", "purchase"): 2, ("2024-03-02", "page_view"): 1}
    rerun = jobs.read_stream(spark, feed, USER_EVENTS, files_per_batch=1)
    jobs.run_to_change_log(jobs.daily_stage_users(rerun), out, "stage_users_test_again")
    again = jobs.latest_state(spark, out, ["event_day", "event_type"], jobs.daily_stage_users(rerun).schema)
    assert {(str(r.event_day), r.event_type): r.users for r in again.collect()} == got
    rev_out = f"{scratch}/source_revenue"
    revenue = jobs.source_revenue(jobs.read_stream(spark, feed, USER_EVENTS, files_per_batch=1))
    jobs.run_to_change_log(revenue, rev_out, "source_revenue_test")
    rev = {r.traffic_source: (r.purchases, r.revenue) for r in
           jobs.latest_state(spark, rev_out, ["traffic_source"], revenue.schema).collect()}
    assert rev == {"email": (1, Decimal("10.00")), "Email": (1, Decimal("0.00"))}


def test_streaming_daily_sales_matches_batch(spark, sf001):
    got = {r.sale_day: (r.orders, r.revenue) for r in jobs.streaming_daily_sales(spark, sf001).collect()}
    sales = tables.sale_records(spark, sf001)
    batch = sales.groupBy(F.to_date("sale_date").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("r"))
    expected = {r.d: (r.n, r.r if r.r is not None else Decimal("0.00")) for r in batch.collect()}
    assert got == expected


def test_funnel_job_writes_its_tables_from_a_parsed_log(spark, sf001, scratch):
    from salesops.plans import funnel as fplans

    csv_path = f"{scratch}/events_csv"
    write_csv_table(tables.user_events(spark, sf001).repartition(2), csv_path, drop=())
    paths = fplans.run_funnel_report(spark, sf001, f"{scratch}/funnel", fplans.read_event_log_csv(spark, csv_path))
    metrics = {r.metric: r.value for r in spark.read.parquet(paths["metrics"]).collect()}
    assert len(metrics) == 29
    stages = fplans.funnel_stages(spark, sf001).first()
    assert metrics["stage1_views"] == stages.stage1_views
    assert spark.read.parquet(paths["drop_off"]).count() == 4
    by_source = spark.read.parquet(paths["by_source"]).count()
    assert by_source == fplans.funnel_by_source(spark, sf001).count()


def test_dashboard_job_writes_its_tables(spark, sf001, scratch):
    paths = splans.run_sales_dashboard(spark, sf001, f"{scratch}/dash")
    metrics = spark.read.parquet(paths["metrics"]).collect()
    assert len(metrics) == 30 and len({r.metric for r in metrics}) == 30
    assert spark.read.parquet(paths["leaderboard"]).count() <= 10
    daily = spark.read.parquet(paths["daily"]).agg(F.sum("revenue")).first()[0]
    core = {r.metric: r.value for r in metrics}
    assert daily == pytest.approx(core["core_total_revenue"], abs=0.005)


def test_funnel_job_tables_equal_the_standalone_reports(spark, sf001, odd_dir, scratch):
    from salesops.plans import funnel as fplans

    for data_dir in (sf001, odd_dir):
        paths = fplans.run_funnel_report(spark, data_dir, f"{scratch}/{data_dir[-4:]}")
        pairs = [
            ("by_source", fplans.funnel_by_source),
            ("revenue_by_source", fplans.revenue_by_source),
            ("drop_off", fplans.funnel_drop_off),
        ]
        for key, query in pairs:
            assert sorted_rows(spark.read.parquet(paths[key]).collect()) == sorted_rows(query(spark, data_dir).collect())
        metrics = {r.metric: r.value for r in spark.read.parquet(paths["metrics"]).collect()}
        for query in (fplans.funnel_conversion, fplans.time_to_conversion, fplans.revenue_funnel):
            for name, value in query(spark, data_dir).first().asDict().items():
                assert metrics[name] == (None if value is None else float(value)), name


def test_dashboard_tables_equal_the_standalone_reports(spark, odd_dir, scratch):
    paths = splans.run_sales_dashboard(spark, odd_dir, f"{scratch}/dash_odd")
    pairs = [
        ("regions", splans.regional_performance),
        ("leaderboard", splans.top_reps),
        ("categories", splans.category_performance),
        ("daily", splans.daily_revenue),
    ]
    for key, query in pairs:
        assert sorted_rows(spark.read.parquet(paths[key]).collect()) == sorted_rows(query(spark, odd_dir).collect())
    metrics = {r.metric: r.value for r in spark.read.parquet(paths["metrics"]).collect()}
    for prefix, query in (("core_", splans.monthly_core_metrics), ("growth_", splans.growth_metrics),
                          ("summary_", splans.executive_summary)):
        for name, value in query(spark, odd_dir).first().asDict().items():
            assert metrics[prefix + name] == (None if value is None else float(value)), name


def test_streams_resume_where_they_stopped(spark, scratch):
    feed, out = f"{scratch}/feed2", f"{scratch}/resume"
    first = [_event(1, 1, 1, "page_view", "email", None, 1), _event(2, 1, 1, "purchase", "email", "10", 1)]
    later = [_event(3, 2, 1, "page_view", "email", None, 8), _event(2, 1, 1, "purchase", "email", "10", 8),
             _event(4, 1, 1, "page_view", "ads", None, 8)]
    spark.createDataFrame(first, USER_EVENTS).coalesce(1).write.parquet(f"{feed}/part=1")
    schema = None
    for name in ("resume_a", "resume_b"):
        events = jobs.read_stream(spark, f"{feed}/*", USER_EVENTS)
        agg = jobs.daily_stage_users(events)
        schema = agg.schema
        jobs.run_to_change_log(agg, out, name)
        if name == "resume_a":
            got = {(r.event_type, r.users) for r in jobs.latest_state(spark, out, ["event_day", "event_type"], schema).collect()}
            assert got == {("page_view", 1), ("purchase", 1)}
            spark.createDataFrame(later, USER_EVENTS).coalesce(1).write.parquet(f"{feed}/part=2")
    got = {(r.event_type, r.users) for r in jobs.latest_state(spark, out, ["event_day", "event_type"], schema).collect()}
    assert got == {("page_view", 2), ("purchase", 1)}


def test_upsert_handles_batches_out_of_file_order(spark, sf001, scratch):
    raw = tables.raw_customers(spark, sf001)
    table = CustomerTable(spark, f"{scratch}/ooo", AS_OF)
    cut = raw.agg(F.percentile("row_seq", 0.5)).first()[0]
    table.merge_batch(2, raw.where(F.col("row_seq") > cut))
    table.merge_batch(1, raw.where(F.col("row_seq") <= cut))
    assert sorted_rows(table.read().collect()) == sorted_rows(cops.clean_customers(raw, AS_OF).collect())


def test_streaming_event_jobs_match_batch_sql(spark, sf001):
    from helpers import assert_matches_sql

    stage_users = jobs.streaming_daily_stage_users(spark, sf001)
    assert_matches_sql(stage_users, sf001, """
        SELECT CAST(event_date AS DATE) AS event_day, event_type, CAST(count(DISTINCT user_id) AS BIGINT) AS users
        FROM user_events
        WHERE event_date IS NOT NULL AND user_id IS NOT NULL
          AND event_type IN ('page_view', 'add_to_cart', 'checkout_start', 'payment_info', 'purchase')
        GROUP BY 1, 2""")
    revenue = jobs.streaming_source_revenue(spark, sf001)
    assert_matches_sql(revenue, sf001, """
        WITH p AS (SELECT DISTINCT event_id, traffic_source, amount FROM user_events
                   WHERE event_type = 'purchase' AND traffic_source IS NOT NULL)
        SELECT traffic_source, CAST(count(*) AS BIGINT) AS purchases,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
        FROM p GROUP BY 1""")


def test_compaction_keeps_the_table_and_later_merges_exact(spark, sf001, scratch):
    raw = tables.raw_customers(spark, sf001)
    table = CustomerTable(spark, f"{scratch}/compact", AS_OF)
    a, b = raw.approxQuantile("row_seq", [0.3, 0.6], 0.0)
    table.merge_batch(1, raw.where(F.col("row_seq") <= a))
    table.merge_batch(3, raw.where(F.col("row_seq") > b))
    before = sorted_rows(table.read().collect())
    assert table.compact() and not table.compact()
    assert sorted_rows(table.read().collect()) == before
    table.merge_batch(2, raw.where((F.col("row_seq") > a) & (F.col("row_seq") <= b)))
    assert not table.merge_batch(1, raw.where(F.col("row_seq") <= a))
    assert sorted_rows(table.read().collect()) == sorted_rows(cops.clean_customers(raw, AS_OF).collect())


def test_stored_sketch_table_answers_the_window(spark, sf001, scratch):
    from salesops.operators import funnel as fops
    from salesops.plans import funnel as fplans

    path = fplans.run_stage_day_sketches(spark, sf001, f"{scratch}/sketches")
    stored = spark.read.parquet(path)
    events = tables.user_events(spark, sf001)
    assert fops.approx_funnel_stages(events, day_sketches=stored).first() == fplans.approx_funnel_stages(spark, sf001).first()


def test_cleaning_job_deduplicates_once_and_sums_up_its_tables(spark, odd_dir, scratch):
    paths = cplans.run_customer_cleaning(spark, odd_dir, f"{scratch}/clean_once")
    summary = spark.read.parquet(paths["summary"]).first()
    assert summary == cplans.cleaning_summary(spark, odd_dir).first()
    counts = {name: spark.read.parquet(paths[name]).count() for name in ("firsts", "clean", "quarantine")}
    assert counts["firsts"] == counts["clean"] + counts["quarantine"]
    assert summary.clean_records == counts["clean"] and summary.invalid_removed == counts["quarantine"]
