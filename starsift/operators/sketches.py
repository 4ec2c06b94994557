"""Approximate aggregations using fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import tokenize
from starsift.operators.categories import join_categories
from starsift.operators.reviews import filter_dated, filter_rated, filter_not_null

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# The error of a frequent-items sketch is at most 3.5 / size times the total item count.
_FREQUENT_ITEMS_ERROR = 3.5
# Per-task sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 512
_QUANTILE_ACCURACY = 2000


def build_yearly_user_sketches(reviews: DataFrame) -> DataFrame:
    """Return the exact ``n_reviews`` and a mergeable HLL sketch of ``users`` for each year."""
    by_year = filter_dated(reviews).groupBy("review_year")
    return by_year.agg(F.count("*").alias("n_reviews"), _user_sketch().alias("users"))


def estimate_users(sketches: DataFrame, years: Sequence[int]) -> DataFrame:
    """Merge the sketches for ``years`` into a single-row distinct user estimate, ``est_users``."""
    selected = sketches.filter(F.col("review_year").isin(*years))
    return selected.agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("est_users")
    )


def estimate_users_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct users. The input has at most 10,000 sketches."""
    window = Window.orderBy("review_year").rowsBetween(Window.unboundedPreceding, 0)
    return sketches.select(
        "review_year",
        "n_reviews",
        F.hll_sketch_estimate("users").alias("est_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(window)).alias(
            "est_users_so_far"
        ),
    )


def estimate_category_reach(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the exact ``n_reviews`` and estimated distinct users per category and year."""
    hashed = filter_not_null(filter_dated(reviews), "user_id").withColumn(
        "user_id", F.xxhash64("user_id")
    )
    return (
        join_categories(hashed, businesses)
        .groupBy("category", "review_year")
        .agg(
            F.count("*").alias("n_reviews"),
            F.hll_sketch_estimate(_user_sketch()).alias("est_users"),
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    column: str,
    output_col: str,
    share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the values of ``column`` that make up a large share of its ``n_all`` non-null rows.

    Regardless of row order, every value with a frequency of at least ``share`` is reported, none
    below ``share - error`` is, and the estimate in ``output_col`` is within ``error * n_all``.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"need 0 < error < share <= 1, got error {error} and share {share}"
        )
    sketch_size = F.lit(math.ceil(2 * _FREQUENT_ITEMS_ERROR / error))
    max_results = F.lit(math.ceil(1 / (share - error)))
    partial = (
        filter_not_null(df, column)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", column, sketch_size).alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so empty input yields no rows; merging zero sketches would fail.
    merged = partial.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
        F.sum("n").alias("n_all"),
    )
    estimates = F.call_function("approx_top_k_estimate", "sketch", max_results)
    return (
        merged.select(F.inline(estimates), "n_all")
        .toDF(column, output_col, "n_all")
        .filter(F.col(output_col) >= (share - error / 2) * F.col("n_all"))
    )


def estimate_length_quantiles(
    reviews: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of review word count per ``stars`` value, within 0.05% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    lengths = F.percentile_approx(
        F.size(tokenize("text")), quantiles, _QUANTILE_ACCURACY
    )
    return (
        filter_rated(reviews)
        .groupBy("stars")
        .agg(F.count("*").alias("n_reviews"), lengths.alias("est_length"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("stars", "n_reviews", F.inline(F.arrays_zip("pct", "est_length")))
        .select("stars", "pct", "n_reviews", "est_length")
    )


def _user_sketch() -> Column:
    """Build an HLL sketch of user ids, hashed first because it skips nulls and empty strings."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION)
