"""Tables kept by period, in which a rerun replaces only the periods that it brings.

Every run writes its rows to a new folder and then lists its periods in a log.
Readers take, for each period, the latest run listed, so a stopped run stays
invisible and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.sources.workspace import new_run_id


def write_periods(rows: DataFrame, period: str, root: str) -> None:
    """Add ``rows`` to the table at ``root``, in place of its rows of the same ``period`` values."""
    run = new_run_id()
    path = f"{root}/runs/run={run}"
    rows.write.parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    periods = written.select(F.col(period).alias("period")).distinct().withColumn("run", F.lit(run))
    periods.coalesce(1).write.mode("append").parquet(f"{root}/log")


def read_periods(spark: SparkSession, period: str, root: str, schema: str) -> DataFrame:
    """The table at ``root``, whose columns are ``schema``; ``period`` is a date."""
    log = spark.read.schema("period date, run string").parquet(f"{root}/log")
    latest = log.groupBy(F.col("period").alias(period)).agg(F.max("run").alias("run"))
    table = spark.read.option("basePath", f"{root}/runs").schema(f"{schema}, run string").parquet(f"{root}/runs")
    return table.join(latest, ["run", period], "left_semi").drop("run")
