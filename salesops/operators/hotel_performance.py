"""How hotels do today: online visibility, guest ratings and answers to reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesops.functions.numeric import safe_divide
from salesops.functions.text import lower_full, strip_unicode

PERCENTILES = {
    "visibility_percentile": "visibility_score",
    "rating_percentile": "average_rating",
    "response_percentile": "response_rate",
}


def latest_scores(checks: DataFrame) -> DataFrame:
    """Each hotel's latest visibility score; of several at one time, the one with the largest ``check_id``."""
    latest = F.max(F.struct("checked_at", "check_id", "score"))["score"]
    return checks.where("checked_at IS NOT NULL AND score IS NOT NULL").groupBy("prospect_id").agg(latest.alias("visibility_score"))


def review_figures(reviews: DataFrame) -> DataFrame:
    """Each hotel's number of reviews, mean rating, reviews a month and answered share in percent.

    Months run from the hotel's first review to the latest review of any
    hotel, both months included.  Repeated deliveries of a review count once.
    """
    latest = reviews.agg(F.max("reviewed_at")).first()[0]
    month = lambda at: F.year(at) * 12 + F.month(at)
    once = reviews.select("review_id", "prospect_id", "rating", "reviewed_at", F.col("responded_at").isNotNull().alias("answered"))
    figures = once.dropDuplicates(["review_id"]).groupBy("prospect_id").agg(
        F.count("*").alias("total_reviews"),
        F.avg("rating").alias("average_rating"),
        F.count_if("answered").alias("answered"),
        F.min("reviewed_at").alias("first"),
    )
    months = month(F.lit(latest).cast("timestamp_ntz")) - month(F.col("first")) + 1
    return figures.select(
        "prospect_id", "total_reviews", "average_rating",
        safe_divide("total_reviews", months).alias("reviews_per_month"),
        safe_divide(F.col("answered") * 100, "total_reviews").alias("response_rate"),
    )


def current_performance(prospects: DataFrame, reviews: DataFrame, checks: DataFrame) -> DataFrame:
    """Every hotel of ``prospects``, all its columns kept, with its current visibility and review figures.

    Hotels without reviews have 0 of them and no other review figure.
    """
    joined = prospects.join(latest_scores(checks), "prospect_id", "left").join(review_figures(reviews), "prospect_id", "left")
    return joined.withColumn("total_reviews", F.coalesce("total_reviews", F.lit(0)))


def peer_benchmark(performance: DataFrame) -> DataFrame:
    """Where every hotel of ``current_performance`` stands among the other hotels of its city.

    A percentile is the share of peers with a lower value plus half of those
    with an equal one, among peers that have a value: 100 is best.  Case and
    outer blanks of a city don't matter; hotels without a city have no peers.
    Equal values are counted together first, so a city with very many hotels
    is put in order by its distinct values.
    """
    place = lower_full(strip_unicode("city"))
    hotels = performance.withColumn("_place", F.when(place != "", place))
    result = hotels.join(hotels.where("_place IS NOT NULL").groupBy("_place").agg((F.count("*") - 1).alias("peers")), "_place", "left")
    for name, measure in PERCENTILES.items():
        values = hotels.where(F.col("_place").isNotNull() & F.col(measure).isNotNull()).groupBy("_place", measure).agg(F.count("*").alias("_same"))
        city = Window.partitionBy("_place")
        upto = F.sum("_same").over(city.orderBy(measure))
        share = safe_divide(100 * (upto - F.col("_same")) + 50 * (F.col("_same") - 1), F.sum("_same").over(city) - 1)
        result = result.join(values.select("_place", measure, share.alias(name)), ["_place", measure], "left")
    return result.select("prospect_id", "hotel_name", "city", F.coalesce("peers", F.lit(0)).cast("long").alias("peers"), *PERCENTILES)
