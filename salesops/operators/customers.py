"""Customer-record quality: audit, deduplicate, standardize, validate, enrich.

The raw export carries ``row_seq``, its file order.  Every operator is a
function from DataFrame to DataFrame and can be chained with
``DataFrame.transform``.  Grouping never sends a whole group to one task as
a list: deduplication keeps the first line of each key with a ``min`` over a
struct that starts with ``row_seq``, an aggregate Spark combines on the map
side, so a key repeated on a third of all lines costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.functions.numeric import sum_or_zero
from salesops.functions.temporal import (
    floor_days_between,
    ntz_literal,
    parse_iso_lenient,
    parse_timestamp_or_null,
    parse_timestamp_strict,
)
from salesops.functions.text import lower_full, strip_unicode, title_case

DATA_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "city", "age",
    "registration_date",
)
TEXT_COLUMNS = ("first_name", "last_name", "email", "phone", "city")
TITLE_COLUMNS = ("first_name", "last_name", "city")
LOWER_COLUMNS = ("email",)
DEDUP_KEYS = ("customer_id", "email")

# Visible defaults for missing contact details, and the flag values built on them.
CONTACT_DEFAULTS = {"phone": "Not provided!", "city": "Unknown!"}
COMPLETE, INCOMPLETE = "Complete", "Incomplete"

MIN_AGE, MAX_AGE = 0, 120


def email_is_valid(email="email") -> F.Column:
    """An email is valid when it contains ``@`` anywhere; NULL is invalid."""
    c = F.col(email) if isinstance(email, str) else email
    return F.coalesce(c.contains("@"), F.lit(False))


def age_is_valid(age="age", min_age: float = MIN_AGE, max_age: float = MAX_AGE) -> F.Column:
    """An age is valid inside ``[min_age, max_age]``; NULL is invalid."""
    c = F.col(age) if isinstance(age, str) else age
    return F.coalesce(c.between(min_age, max_age), F.lit(False))


def age_is_impossible(age="age", min_age: float = MIN_AGE, max_age: float = MAX_AGE) -> F.Column:
    """Below ``min_age`` or above ``max_age``; a NULL age is not impossible."""
    c = F.col(age) if isinstance(age, str) else age
    return F.coalesce((c < min_age) | (c > max_age), F.lit(False))


def quality_audit(raw: DataFrame, order: str = "row_seq") -> DataFrame:
    """One row: ``total_record``, ``duplicate_rows``, ``invalid_emails``, ``invalid_ages``.

    A duplicate is a line equal in every column but ``order`` to an earlier
    line, NULL equal to NULL and text compared exactly.  Identical lines are
    grouped once (combined on the map side) and every count is weighted by the
    group size.
    """
    columns = [c for c in raw.columns if c != order]
    groups = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_record"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(~email_is_valid(), n)), F.lit(0)).cast("long").alias("invalid_emails"),
        F.coalesce(F.sum(F.when(age_is_impossible(), n)), F.lit(0)).cast("long").alias("invalid_ages"),
    )


def missing_mask(df: DataFrame, key: str = "row_seq") -> DataFrame:
    """The row key plus one boolean per other column, true where the cell is NULL."""
    return df.select(key, *[F.col(c).isNull().alias(c) for c in df.columns if c != key])


def dedup_keep_first(
    df: DataFrame, keys: Iterable[str] = DEDUP_KEYS, order: str = "row_seq"
) -> DataFrame:
    """Keep the line with the smallest ``order`` of each ``keys`` group.

    Keys compare exactly as stored and NULL equals NULL.  The minimum of a
    struct led by ``order`` picks the whole first line in one aggregation,
    combined partially before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    kept = df.groupBy(*keys).agg(first)
    return kept.select(
        *[F.col(f"_first.{c}").alias(c) if c not in keys else F.col(c) for c in df.columns]
    )


def standardize_text(
    df: DataFrame,
    title: Iterable[str] = TITLE_COLUMNS,
    lower: Iterable[str] = LOWER_COLUMNS,
    strip: Iterable[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Strip Unicode white space, then title-case and lower-case the named columns.

    Applying it twice changes nothing further.  NULL stays NULL and a blank
    value becomes the empty string.
    """
    title, lower, strip = set(title), set(lower), set(strip)
    out = []
    for c in df.columns:
        value = F.col(c)
        if c in strip:
            value = strip_unicode(value)
        if c in title:
            value = title_case(value)
        elif c in lower:
            value = lower_full(value)
        out.append(value.alias(c) if c in strip | title | lower else F.col(c))
    return df.select(*out)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = CONTACT_DEFAULTS) -> DataFrame:
    """Replace NULL in each named column by its default; empty strings stay."""
    return df.na.fill(dict(defaults))


def filter_valid_customers(
    df: DataFrame, min_age: float = MIN_AGE, max_age: float = MAX_AGE
) -> DataFrame:
    """Keep lines whose email contains ``@`` and whose age is within bounds."""
    return df.where(email_is_valid() & age_is_valid("age", min_age, max_age))


def add_full_name(df: DataFrame) -> DataFrame:
    """``full_name`` = first name, one space, last name; NULL if either is NULL."""
    return df.withColumn("full_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))


def parse_registration_dates(df: DataFrame, column: str = "registration_date") -> DataFrame:
    """Registration text to a zone-free timestamp; unreadable text becomes NULL."""
    return df.withColumn(column, parse_iso_lenient(column))


def parse_timestamps(
    df: DataFrame, column: str, fmt: str | None = None, errors: str = "raise"
) -> DataFrame:
    """Parse a text column into a zone-free timestamp.

    Without ``fmt`` the text must be ISO (``YYYY-MM-DD`` with an optional
    ``HH:MM:SS[.ffffff]``); with ``fmt`` it must follow that Spark datetime
    pattern.  ``errors='raise'`` fails the job on unreadable non-null text,
    ``errors='coerce'`` turns it into NULL.  The result never depends on
    other rows.
    """
    c = F.col(column)
    if fmt is None:
        parsed = parse_timestamp_strict(c, column) if errors == "raise" else parse_timestamp_or_null(c)
    elif errors == "raise":
        parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    else:
        parsed = F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))
    return df.withColumn(column, parsed)


def add_days_since(
    df: DataFrame, as_of: dt.datetime, column: str = "registration_date"
) -> DataFrame:
    """``days_since_registration``: whole days from ``column`` to ``as_of``, rounded down."""
    return df.withColumn(
        "days_since_registration", floor_days_between(F.col(column), ntz_literal(as_of))
    )


def flag_completeness(df: DataFrame, sentinels: Mapping[str, str] = CONTACT_DEFAULTS) -> DataFrame:
    """``data_quality_flag``: ``Incomplete`` when a contact column holds its default.

    NULL counts as the default, so the flag is the same before or after filling.
    """
    incomplete = F.lit(False)
    for column, sentinel in sentinels.items():
        incomplete = incomplete | (F.coalesce(F.col(column), F.lit(sentinel)) == F.lit(sentinel))
    return df.withColumn(
        "data_quality_flag", F.when(incomplete, F.lit(INCOMPLETE)).otherwise(F.lit(COMPLETE))
    )


def prepare_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate, standardize and fill: the first three cleaning steps."""
    return raw.transform(dedup_keep_first).transform(standardize_text).transform(fill_defaults)


def enrich_customers(valid: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Parse registration dates and add the name, age-of-account and flag columns."""
    return (
        valid.transform(parse_registration_dates)
        .transform(add_full_name)
        .transform(add_days_since, as_of)
        .transform(flag_completeness)
    )


def clean_customers_from_firsts(firsts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clean lines already reduced to the first of each key: standardize to flag."""
    prepared = firsts.transform(standardize_text).transform(fill_defaults)
    return enrich_customers(filter_valid_customers(prepared), as_of)


def clean_customers(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The CRM-ready customer table.

    Order matters: duplicates are removed on the raw values first, so an
    invalid first line still displaces its later copies before it is dropped
    itself.
    """
    return clean_customers_from_firsts(dedup_keep_first(raw), as_of)


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` for each column, in column order."""
    columns = list(columns) if columns is not None else df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


def value_distribution(df: DataFrame, column: str = "data_quality_flag") -> DataFrame:
    """Each non-null value of ``column`` with its ``count``, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(column))
    )


def cleaning_summary(raw: DataFrame, order: str = "row_seq") -> DataFrame:
    """One row: lines in, repeated lines removed, invalid lines removed, lines out.

    One aggregation over the deduplication keys gives both removals: the group
    size counts the copies, and ``min_by`` on ``order`` tells whether the
    surviving first line is invalid after cleaning.
    """
    email = lower_full(strip_unicode(F.col("email")))
    invalid = ~(email_is_valid(email) & age_is_valid())
    groups = raw.groupBy(*DEDUP_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(invalid, F.col(order)).alias("_invalid")
    )
    return _summary(
        groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("original_records"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates_removed"),
            F.count_if(F.col("_invalid")).cast("long").alias("invalid_removed"),
        )
    )


def summary_from_firsts(firsts: DataFrame, original_records: int) -> DataFrame:
    """``cleaning_summary`` from the first line of each key and the number of lines before."""
    email = lower_full(strip_unicode(F.col("email")))
    return _summary(
        firsts.agg(
            F.lit(original_records).cast("long").alias("original_records"),
            (F.lit(original_records) - F.count(F.lit(1))).cast("long").alias("duplicates_removed"),
            F.count_if(~(email_is_valid(email) & age_is_valid())).cast("long").alias("invalid_removed"),
        )
    )


def _summary(totals: DataFrame) -> DataFrame:
    clean = F.col("original_records") - F.col("duplicates_removed") - F.col("invalid_removed")
    return totals.select(
        "original_records",
        "duplicates_removed",
        "invalid_removed",
        clean.alias("clean_records"),
        (F.col("original_records") - clean).alias("records_removed"),
    )


def quarantine_invalid(raw: DataFrame) -> DataFrame:
    """The deduplicated lines that fail validation, with the reason.

    ``reason`` is ``email``, ``age`` or ``email_and_age``; the email is shown
    stripped and lower-cased.  With the clean table these lines account for
    every deduplicated line exactly once.
    """
    return quarantine_from_firsts(dedup_keep_first(raw.select("row_seq", *DEDUP_KEYS, "age")))


def quarantine_from_firsts(firsts: DataFrame) -> DataFrame:
    """``quarantine_invalid`` of lines already reduced to the first of each key."""
    email = lower_full(strip_unicode(F.col("email")))
    bad_email, bad_age = ~email_is_valid(email), ~age_is_valid()
    reason = (
        F.when(bad_email & bad_age, F.lit("email_and_age"))
        .when(bad_email, F.lit("email"))
        .when(bad_age, F.lit("age"))
    )
    return firsts.select(
        "row_seq", "customer_id", email.alias("email"), "age", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def purchase_history(clean: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per known customer of ``clean``: who it is and what it bought.

    The texts come from the customer's first clean line.  Sales are summed per
    customer before the join, so several clean lines count each sale once and
    a busy customer is one row by then.  Customers without sales stay, with 0
    orders, revenue and profit and no dates.
    """
    texts = ["full_name", "email", "city", "data_quality_flag"]
    first = F.min(F.struct("row_seq", *texts)).alias("_first")
    customers = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(first)
    bought = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        sum_or_zero("amount").alias("revenue"),
        sum_or_zero("cost").alias("_cost"),
        F.to_date(F.min("sale_date")).alias("first_sale_date"),
        F.to_date(F.max("sale_date")).alias("last_sale_date"),
    )
    revenue, cost = F.coalesce("revenue", F.lit(0)), F.coalesce("_cost", F.lit(0))
    return customers.join(bought, "customer_id", "left").select(
        "customer_id",
        *[F.col(f"_first.{c}").alias(c) for c in texts],
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        revenue.cast("decimal(18,2)").alias("revenue"),
        (revenue - cost).cast("decimal(18,2)").alias("gross_profit"),
        "first_sale_date",
        "last_sale_date",
    )


def preview(df: DataFrame, n: int = 12, order: str = "row_seq", columns=None) -> DataFrame:
    """The first ``n`` rows by ``order``, optionally fewer columns."""
    top = df.orderBy(F.asc(order)).limit(n)
    return top.select(*columns) if columns else top
