"""Intermediate tables that survive the loss of an executor.

A staged table is written as Parquet below the shared folder that
``spark.checkpoint.dir`` names and read back, so that later steps neither
recompute it nor depend on files that only one executor can see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesops.sources.workspace import shared_root


def stage_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one staged table."""
    return f"{shared_root(spark)}/salesops/llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = stage_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """How many shuffle partitions the session asks for."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
