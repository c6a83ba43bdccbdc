"""Labels printed on reports: euro amounts, signed differences, percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesops.functions.columns import as_column

EURO = "€ "


def euro_label(x) -> Column:
    """``€ 1,234``: whole euros with comma thousands; NULL stays NULL."""
    return F.concat(F.lit(EURO), F.format_number(as_column(x), 0))


def signed_euro_label(x) -> Column:
    """``+ € 56`` for zero or more, ``- € 56`` (the absolute value) below zero."""
    c = as_column(x)
    return F.when(c >= 0, F.concat(F.lit("+ "), euro_label(c))).when(
        c < 0, F.concat(F.lit("- "), euro_label(F.abs(c)))
    )


def signed_percent_label(x) -> Column:
    """``+ 4.4%`` for zero or more, ``-4.4%`` below zero, at one decimal."""
    c = as_column(x)
    return F.when(c >= 0, F.concat(F.lit("+ "), F.format_number(c, 1), F.lit("%"))).when(
        c < 0, F.concat(F.format_number(c, 1), F.lit("%"))
    )


def long_date_label(x) -> Column:
    """A date as ``01 July 2024``."""
    return F.date_format(as_column(x), "dd MMMM yyyy")
