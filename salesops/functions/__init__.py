"""Column expressions shared by the operators: rounding, text, time, draws, labels."""

from salesops.functions.numeric import (
    growth,
    money,
    pct,
    r2,
    rate,
    ratio,
    round_half_even,
    safe_divide,
    sum_or_zero,
)
from salesops.functions.text import lower_full, strip_unicode, title_case
from salesops.functions.temporal import (
    floor_days_between,
    minutes_between,
    month_start,
    ntz_literal,
    parse_iso_lenient,
    parse_timestamp_strict,
)

__all__ = [
    "floor_days_between",
    "growth",
    "lower_full",
    "minutes_between",
    "money",
    "month_start",
    "ntz_literal",
    "parse_iso_lenient",
    "parse_timestamp_strict",
    "pct",
    "r2",
    "rate",
    "ratio",
    "round_half_even",
    "safe_divide",
    "strip_unicode",
    "sum_or_zero",
    "title_case",
]
