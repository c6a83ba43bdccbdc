"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id in ``links`` (a, b): id and component, the smallest id it reaches.

    Each round gives every id the smallest component among its neighbours' and
    then that component's own, so the rounds grow with the logarithm of the
    longest chain.  Nothing but the number of changes reaches the driver.
    """
    # Written first, as each link must be there in both directions even if ``links`` varies from run to run.
    both = staged(links.select("a", "b").where("a <> b"), "given-links")
    both = staged(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    parts = staged(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(parts.select(F.col("id").alias("b"), F.col("component").alias("c")), "b")
        near = near.groupBy(F.col("a").alias("id")).agg(F.min("c").alias("near"))
        after = parts.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        jump = parts.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        after = after.join(jump, "next").select("id", F.least("next", "beyond").alias("now"), F.col("component").alias("was"))
        after = staged(after, "components")
        parts = after.select("id", F.col("now").alias("component"))
        if after.where("now <> was").isEmpty():
            return parts
