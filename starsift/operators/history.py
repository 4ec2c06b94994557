"""Daily time series for each business.

Reviews are aggregated to one row per business and day before any window function runs, so window
size is bounded by the number of days rather than by review volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.dates import review_day
from starsift.functions.stars import finite_or_null
from starsift.operators.reviews import star_totals, filter_not_null


def rating_history(reviews: DataFrame, recent_days: int = 90) -> DataFrame:
    """Return daily rated review counts per business, with cumulative and rolling mean stars."""
    require_at_least(1, recent_days=recent_days)
    cumulative = _business_day_window().rowsBetween(Window.unboundedPreceding, 0)
    rolling = _business_day_window().rangeBetween(1 - recent_days, 0)
    stars = F.sum("stars_sum")
    count = F.sum("n_reviews")
    return star_totals(_with_review_day(reviews), "review_day").select(
        "business_id",
        "review_day",
        "n_reviews",
        count.over(cumulative).alias("total_reviews"),
        (stars.over(cumulative) / count.over(cumulative)).alias("avg_stars"),
        (stars.over(rolling) / count.over(rolling)).alias("recent_avg_stars"),
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 5, lookback_days: int = 90
) -> DataFrame:
    """Find days with at least ``min_reviews`` reviews and more than ``factor`` times the baseline.

    The baseline is the business's mean daily review count over the preceding ``lookback_days``.
    """
    require_at_least(1, lookback_days=lookback_days)
    daily_stats = (
        _with_review_day(reviews)
        .groupBy("business_id", "review_day")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg(finite_or_null(F.col("stars"))).alias("avg_stars"),
        )
    )
    prior_count = F.sum("n_reviews").over(
        _business_day_window().rangeBetween(-lookback_days, -1)
    )
    count = F.col("n_reviews")
    return (
        daily_stats.withColumn("n_before", F.coalesce(prior_count, F.lit(0)))
        .filter(
            (count >= min_reviews)
            & (count * lookback_days > F.col("n_before") * factor)
        )
        .select(
            "business_id", "review_day", "n_reviews", "n_before", "n_users", "avg_stars"
        )
    )


def _with_review_day(reviews: DataFrame) -> DataFrame:
    with_day = reviews.withColumn("review_day", review_day("date"))
    return filter_not_null(with_day, "business_id", "review_day")


def _business_day_window() -> WindowSpec:
    return Window.partitionBy("business_id").orderBy(F.unix_date("review_day"))
