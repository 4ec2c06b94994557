"""Review counts and totals by user, business and year.

Ids are compared exactly and rows are not deduplicated. Every aggregation is partially computed
before the shuffle, so a hot user or business key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import in_year, review_year, extract_year_prefix
from starsift.functions.stars import finite_or_null, is_finite
from starsift.operators.ranking import rank_all, top_k

_SAMPLE_RESOLUTION = 1 << 40


def project_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select top-level columns by case-sensitive name, raising an error for unknown names."""
    unknown = [field for field in fields if field not in df.columns]
    if unknown or not fields:
        raise ValueError(f"fields must be some of {df.columns}, got {list(fields)}")
    return df.select(*fields)


def filter_year(reviews: DataFrame, year: int) -> DataFrame:
    """Return reviews whose ``date`` starts with ``year``."""
    return reviews.filter(in_year("date", year))


def filter_rated(reviews: DataFrame) -> DataFrame:
    """Return reviews with finite ``stars``, without checking the rating range."""
    return reviews.filter(is_finite(F.col("stars")))


def filter_dated(reviews: DataFrame) -> DataFrame:
    """Add ``review_year`` and drop reviews without one."""
    return filter_not_null(
        reviews.withColumn("review_year", review_year("date")), "review_year"
    )


def split_at_year(reviews: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Split reviews into those before ``year`` and those in or after it, dropping undated ones."""
    is_earlier = review_year("date") < year
    return reviews.filter(is_earlier), reviews.filter(~is_earlier)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def sample_reviews(reviews: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each ``review_id`` with probability ``fraction``, keeping all of its rows.

    Sampling hashes the seed and the id, so it needs no shuffle and is stable when rows are
    reordered or added.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), "review_id"), _SAMPLE_RESOLUTION
    )
    return reviews.filter(bucket < int(fraction * _SAMPLE_RESOLUTION))


def count_reviews(reviews: DataFrame) -> DataFrame:
    """Return a single row with the review count as ``n_reviews``."""
    return reviews.agg(F.count("*").alias("n_reviews"))


def count_reviews_in_year(reviews: DataFrame, year: int) -> DataFrame:
    """Return a single row with the review count for ``year`` as ``n_reviews``."""
    return count_reviews(filter_year(reviews, year))


def count_distinct_users(reviews: DataFrame) -> DataFrame:
    """Return a single row with the exact ``n_users``, counting null ids as one user."""
    return reviews.select("user_id").distinct().agg(F.count("*").alias("n_users"))


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    """Return ``n_reviews`` per ``user_id``, counting null ids as one user."""
    return reviews.groupBy("user_id").agg(F.count("*").alias("n_reviews"))


def top_users(reviews: DataFrame, m: int) -> DataFrame:
    """Return the ``m`` users with the most reviews, breaking ties by ascending id."""
    return top_k(reviews_per_user(reviews), [F.desc("n_reviews"), "user_id"], m)


def rank_users(reviews: DataFrame) -> DataFrame:
    """Return all users with a ``rank``, using the same ordering as :func:`top_users`."""
    return rank_all(reviews_per_user(reviews), [F.desc("n_reviews"), "user_id"])


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    """Return ``n_reviews`` per non-null ``business_id``."""
    by_business = filter_not_null(reviews, "business_id").groupBy("business_id")
    return by_business.agg(F.count("*").alias("n_reviews"))


def filter_busy_businesses(reviews: DataFrame, n: int) -> DataFrame:
    """Return businesses with strictly more than ``n`` reviews."""
    return reviews_per_business(reviews).filter(F.col("n_reviews") > n)


def star_totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Aggregate rated reviews into ``stars_sum`` and ``n_reviews`` by business and ``keys``."""
    return (
        filter_not_null(filter_rated(reviews), "business_id")
        .groupBy("business_id", *keys)
        .agg(F.sum("stars").alias("stars_sum"), F.count("*").alias("n_reviews"))
    )


def sum_star_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum star totals by ``keys`` and add ``avg_stars``, weighting every review equally."""
    summed = totals.groupBy(*keys).agg(
        F.sum("stars_sum").alias("stars_sum"), F.sum("n_reviews").alias("n_reviews")
    )
    return with_avg_stars(summed)


def with_avg_stars(totals: DataFrame) -> DataFrame:
    """Add ``avg_stars`` to star totals; it is null where there are no reviews."""
    return totals.withColumn("avg_stars", F.try_divide("stars_sum", "n_reviews"))


def business_star_totals(reviews: DataFrame) -> DataFrame:
    """Return each business's total and rated review counts, and its sum and mean of stars."""
    stars = finite_or_null(F.col("stars"))
    return (
        filter_not_null(reviews, "business_id")
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count(stars).alias("n_rated"),
            F.coalesce(F.sum(stars), F.lit(0.0)).alias("stars_sum"),
        )
        .withColumn("avg_stars", F.try_divide("stars_sum", "n_rated"))
    )


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Return review count, exact distinct user and business counts, and mean stars per ``period``.

    A period is a year, ``unknown`` for reviews without one, or ``all``. Null user ids count as one
    user, whereas null business ids are excluded from the business count.
    """
    with_period = reviews.select(
        F.coalesce(extract_year_prefix("date"), F.lit("unknown")).alias("period"),
        "user_id",
        "business_id",
        finite_or_null(F.col("stars")).alias("stars"),
    )
    totals = {
        "n_reviews": F.count("*"),
        "n_rated": F.count("stars"),
        "stars_sum": F.sum("stars"),
    }
    # Aggregate per user and per business first, so only the aggregates are duplicated for "all".
    per_id = (
        with_period.unpivot(
            ["period", "stars"], ["user_id", "business_id"], "side", "id"
        )
        .groupBy("period", "side", "id")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("period", "side", "id")
        .agg(*(F.sum(name).alias(name) for name in totals))
    )
    placeholder = reviews.sparkSession.range(0, 1, 1, 1).select(
        F.lit("all").alias("period")
    )
    is_user = F.col("side") == "user_id"
    n_reviews, n_rated, stars_sum = (
        F.sum(F.when(is_user, F.col(name))) for name in totals
    )
    return (
        per_id.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.zeroifnull(n_reviews).alias("n_reviews"),
            F.count_if(is_user).alias("n_users"),
            F.count_if(~is_user & F.isnotnull("id")).alias("n_businesses"),
            F.try_divide(stars_sum, n_rated).alias("avg_stars"),
        )
    )


def review_concentration(reviews: DataFrame) -> DataFrame:
    """Return how many users and businesses exceed each review count, and their share of reviews.

    The window runs over a histogram. N reviews yield at most sqrt(2N) distinct counts, so it
    stays below a million rows per side for half a trillion reviews.
    """
    ids = reviews.select(
        F.col("user_id").alias("user"), F.col("business_id").alias("business")
    )
    histogram = (
        filter_not_null(ids.unpivot([], ["user", "business"], "side", "id"), "id")
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_reviews"))
        .groupBy("side", "n_reviews")
        .agg(F.count("*").alias("n_ids"))
    )
    by_side = Window.partitionBy("side")
    higher_counts = by_side.orderBy(F.desc("n_reviews")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    volume = F.sum(F.col("n_reviews") * F.col("n_ids"))
    return histogram.withColumns(
        {
            "n_ids_over": F.coalesce(F.sum("n_ids").over(higher_counts), F.lit(0)),
            "share_over": F.coalesce(volume.over(higher_counts), F.lit(0))
            / volume.over(by_side),
        }
    )


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute yearly active users and retention for cohorts defined by first review year."""
    active_years = (
        filter_not_null(filter_dated(reviews), "user_id")
        .groupBy("user_id", "review_year")
        .agg(F.count("*").alias("n_reviews"))
        .withColumn(
            "cohort_year", F.min("review_year").over(Window.partitionBy("user_id"))
        )
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_year"))
    return (
        active_years.groupBy("cohort_year", "review_year")
        .agg(F.count("*").alias("n_users"), F.sum("n_reviews").alias("n_reviews"))
        .withColumn("retention", F.col("n_users") / cohort_size)
    )
