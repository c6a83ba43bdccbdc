"""Which customer lines belong to the same person.

Lines are linked by a shared customer id or a shared email address, and links
carry on from line to line.  Every key stands for a link from its lines to the
first of them, so a key on very many lines costs one link each, never a pair
for every two of them.  The links are then pulled together until every line
points at the first line of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesops.functions.text import lower_full, strip_unicode
from salesops.operators.lookup import lookup
from salesops.sources.workspace import written


def email_address(email) -> Column:
    """The email stripped and in lower case; NULL without an ``@`` between two characters."""
    address = lower_full(strip_unicode(email))
    return F.when(address.rlike("(?s).@."), address)


def point_at_first(links: DataFrame, heavy: int = 1_000_000) -> DataFrame:
    """For links (a, b) between numbers, the smallest number that each can reach: (a, b), without those of a = b.

    In every round each number first hands the smallest of its neighbours to
    the larger ones, then to the smaller ones and itself.  The rounds grow with
    the logarithm of the longest chain of links, and only a count and a
    checksum of each round reach the driver.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        up = lookup(both, least, ["a"], heavy).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = written(up.distinct(), "links")
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = lookup(up, least, ["a"], heavy).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(down.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links
        before = now


def identity_groups(lines: DataFrame, heavy: int = 1_000_000) -> DataFrame:
    """The person behind every line of ``lines`` (row_seq, customer_id, email).

    Returns row_seq, person_id (the smallest row_seq of the person's lines) and
    group_lines (how many they are).  A line without a customer id or a usable
    address, or alone with them, is a person of its own.  A key with more than
    ``heavy`` lines is spread over many tasks.
    """
    keyed = written(lines.select("row_seq", "customer_id", email_address("email").alias("address")), "customer-keys")
    links = None
    for key in ("customer_id", "address"):
        known = keyed.where(F.col(key).isNotNull()).select(key, "row_seq")
        first = known.groupBy(key).agg(F.min("row_seq").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        found = lookup(known, first, [key], heavy).select(F.col("row_seq").alias("a"), F.col("first").alias("b"))
        links = found if links is None else links.unionByName(found)
    groups = point_at_first(links, heavy)
    person = F.coalesce("b", "row_seq").alias("person_id")
    people = written(keyed.join(groups, F.col("row_seq") == F.col("a"), "left").select("row_seq", person), "people")
    return lookup(people, people.groupBy("person_id").agg(F.count("*").alias("group_lines")), ["person_id"], heavy).select(
        "row_seq", "person_id", "group_lines"
    )
