"""Run folders and the run log: new folders every time, latest published run wins."""

from __future__ import annotations

from salesops.sources.workspace import dataset_tag, finish_run, job_dir, latest_run, start_run


def test_runs_get_new_folders_and_only_published_runs_count(spark, scratch):
    root = f"{scratch}/job"
    assert latest_run(spark, root) is None
    first = start_run(spark, "job", "/data/a", root)
    spark.range(3).write.parquet(first.table("t"))
    assert latest_run(spark, root) is None
    finish_run(spark, first)
    second = start_run(spark, "job", "/data/a", root)
    assert second.path != first.path and second.run_id > first.run_id
    assert latest_run(spark, root).run_id == first.run_id
    spark.range(5).write.parquet(second.table("t"))
    finish_run(spark, second)
    current = latest_run(spark, root)
    assert current.run_id == second.run_id
    assert spark.read.parquet(current.table("t")).count() == 5
    assert spark.read.parquet(first.table("t")).count() == 3


def test_dataset_tags_are_stable_and_distinct(spark):
    assert dataset_tag("/data/sf0.1") == dataset_tag("/data/sf0.1/")
    assert dataset_tag("/data/sf0.1") != dataset_tag("/other/sf0.1")
    assert job_dir(spark, "x", "/data/sf0.1").endswith("/salesops/x/" + dataset_tag("/data/sf0.1"))
