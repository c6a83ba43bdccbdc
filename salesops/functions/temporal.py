"""Date and time expressions.

Event and sale times are zone-free timestamps (``TIMESTAMP_NTZ``).  Literal
bounds are built as zone-free literals so that they compare without any
session time-zone conversion and are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesops.functions.columns import as_column

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# Registration dates must be exactly a day or a day with a time of day.
ISO_DAY_OR_SECOND = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Event and sale times need a full date; a time of day may have up to six decimals.
FULL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a ``date``, ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A ``DATE`` literal from a ``date`` or ISO text."""
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return F.lit(text[:10]).cast("date")


def parse_iso_lenient(x) -> Column:
    """Text of the form ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as a timestamp.

    Anything else, an impossible date such as ``2023-02-30`` included, gives
    NULL instead of an error.  The result depends on the value alone, never
    on other rows.
    """
    c = as_column(x)
    return F.when(c.rlike(ISO_DAY_OR_SECOND), c.try_cast("timestamp_ntz"))


def parse_timestamp_or_null(x) -> Column:
    """Text holding a full date, with or without a time of day, as a zone-free timestamp; NULL for any other text."""
    c = as_column(x)
    return F.when(c.rlike(FULL_TIMESTAMP), c.try_cast("timestamp_ntz"))


def parse_timestamp_strict(x, name: str = "timestamp") -> Column:
    """Text to a zone-free timestamp; any other non-null text fails the job.

    A year or month alone and a time with a zone offset are unreadable too.
    """
    c = as_column(x)
    parsed = parse_timestamp_or_null(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unreadable {name}: "), c)),
    ).otherwise(parsed)


def micros_between(start, end) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", as_column(start), as_column(end))


def minutes_between(start, end) -> Column:
    """Minutes from ``start`` to ``end`` as a double, exact to the microsecond."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_MINUTE))


def floor_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (toward minus infinity).

    Works on whole microseconds: ``(d - pmod(d, day)) / day`` is an exact
    multiple of a day, so the final rounding only removes representation error.
    """
    d = micros_between(start, end)
    day = F.lit(MICROS_PER_DAY)
    return F.round((d - F.pmod(d, day)) / day).cast("long")


def month_start(x) -> Column:
    """First day of the calendar month of a timestamp, as a ``DATE``."""
    return F.trunc(F.to_date(as_column(x)), "month")


def add_months_to_date(d: dt.date, months: int) -> dt.date:
    """Shift the first day of a month by whole calendar months."""
    index = d.year * 12 + (d.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)
