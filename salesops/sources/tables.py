"""Reading the Parquet input tables with their declared schemas.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``,
a file or a folder of part files).  Reads are lazy: filters and column
choices made later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesops.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Table ``name`` from ``data_dir``, read with its declared schema."""
    schema = schema if schema is not None else TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer export."""
    return read_table(spark, data_dir, "raw_customers")


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web event log."""
    return read_table(spark, data_dir, "user_events")


def sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines."""
    return read_table(spark, data_dir, "sale_records")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog."""
    return read_table(spark, data_dir, "products")


def hotel_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel prospect list."""
    return read_table(spark, data_dir, "hotel_prospects")


def hotel_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guest reviews of the hotels."""
    return read_table(spark, data_dir, "hotel_reviews")


def visibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online visibility scores of the hotels."""
    return read_table(spark, data_dir, "visibility_checks")
