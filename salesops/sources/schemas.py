"""Declared schemas of the inputs and of the clean customer table.

Every read passes one of these, so no job depends on type inference and a
file with unexpected types fails at the scan instead of deep in a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


RAW_CUSTOMERS = _schema(
    ("row_seq", LongType()),
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("city", StringType()),
    ("age", DoubleType()),
    ("registration_date", StringType()),
)

CLEAN_CUSTOMERS = _schema(
    ("row_seq", LongType()),
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("city", StringType()),
    ("age", DoubleType()),
    ("registration_date", TimestampNTZType()),
    ("full_name", StringType()),
    ("days_since_registration", LongType()),
    ("data_quality_flag", StringType()),
)

USER_EVENTS = _schema(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("event_date", TimestampNTZType()),
    ("event_type", StringType()),
    ("traffic_source", StringType()),
    ("page_path", StringType()),
    ("amount", MONEY),
    ("received_at", TimestampNTZType()),
)

SALE_RECORDS = _schema(
    ("sale_id", StringType()),
    ("sale_date", TimestampNTZType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("sales_rep", StringType()),
    ("region", StringType()),
    ("amount", MONEY),
    ("cost", MONEY),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("list_price", MONEY),
)

HOTEL_PROSPECTS = _schema(
    ("prospect_id", LongType()),
    ("hotel_name", StringType()),
    ("website", StringType()),
    ("city", StringType()),
    ("rooms", IntegerType()),
    ("adr", DoubleType()),
    ("occupancy", DoubleType()),
)

HOTEL_REVIEWS = _schema(
    ("review_id", LongType()),
    ("prospect_id", LongType()),
    ("rating", DoubleType()),
    ("reviewed_at", TimestampNTZType()),
    ("responded_at", TimestampNTZType()),
)

VISIBILITY_CHECKS = _schema(
    ("check_id", LongType()),
    ("prospect_id", LongType()),
    ("checked_at", TimestampNTZType()),
    ("score", IntegerType()),
)

TABLE_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "user_events": USER_EVENTS,
    "sale_records": SALE_RECORDS,
    "products": PRODUCTS,
    "hotel_prospects": HOTEL_PROSPECTS,
    "hotel_reviews": HOTEL_REVIEWS,
    "visibility_checks": VISIBILITY_CHECKS,
}
