"""Text clean-up expressions for customer records.

All of them run inside the JVM: regular expressions, ``initcap`` and
``lower`` are built-in Spark functions, so no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesops.functions.columns import as_column

# White space removed at either end of a value: every Unicode white-space
# character (tabs, no-break and em spaces included) plus the four ASCII
# information separators U+001C to U+001F, which Python's str.strip also drops.
EDGE_WHITESPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# Split point for title case: right after any character that is not a letter.
AFTER_NON_LETTER = r"(?<=[^\p{L}])"


def strip_unicode(x) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    A blank value becomes the empty string, never NULL.
    """
    return F.regexp_replace(as_column(x), EDGE_WHITESPACE, "")


def title_case(x) -> Column:
    """Title case that restarts after every non-letter.

    The letter that starts the value or follows a non-letter gets its Unicode
    title case and every other letter is lower-cased, so ``o'neil`` becomes
    ``O'Neil`` and ``anne-marie`` becomes ``Anne-Marie``.  Spark's ``initcap``
    alone only restarts after spaces; here the value is cut after each
    non-letter, each piece is ``initcap``-ed and the pieces are joined again.
    """
    pieces = F.split(as_column(x), AFTER_NON_LETTER)
    # initcap uses the one-character title case; "ß" is the letter whose
    # Unicode title case is two characters ("Ss"), so it is spelled out.
    titled = F.transform(pieces, lambda p: F.regexp_replace(F.initcap(p), "^ß", "Ss"))
    return F.array_join(titled, "")


def lower_full(x) -> Column:
    """Lower case with the full Unicode mapping (``İ`` becomes ``i̇``)."""
    return F.lower(as_column(x))
