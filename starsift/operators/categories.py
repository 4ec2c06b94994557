"""Rating and reviewer aggregations by business category.

There are two views of the business table. :func:`explode_categories` preserves duplicates, so a
duplicate listing or category counts its reviews again; the rankings use this view.
:func:`category_memberships` deduplicates to one row per business and category.

Stars are pre-aggregated per business before the join, which Spark does not do automatically.
The business table grows with the data, so no join here forces a broadcast.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.categories import has_categories
from starsift.functions.stars import round_stars
from starsift.functions.text import strip
from starsift.operators.ranking import rank_all, running_total, top_k, top_k_per_group
from starsift.operators.reviews import (
    sum_star_totals,
    filter_dated,
    filter_rated,
    reviews_per_user,
    star_totals,
    with_avg_stars,
    filter_not_null,
)
from starsift.operators.skew import join_skewed
from starsift.workspace import checkpoint, stage_table


def filter_categorized(businesses: DataFrame) -> DataFrame:
    """Return the listings whose ``categories`` is neither null nor empty."""
    return businesses.filter(has_categories(F.col("categories")))


def explode_categories(listings: DataFrame) -> DataFrame:
    """Explode ``categories`` into one row per ``category``, with 1-based position ``piece_no``."""
    other_cols = [name for name in listings.columns if name != "categories"]
    return (
        filter_categorized(listings)
        .select(*other_cols, F.posexplode(F.split("categories", ",")))
        .select(
            *other_cols,
            (F.col("pos") + 1).alias("piece_no"),
            strip("col").alias("category"),
        )
    )


def category_memberships(businesses: DataFrame) -> DataFrame:
    """Return the distinct ``(business_id, category)`` pairs across all listings."""
    return explode_categories(businesses).select("business_id", "category").distinct()


def category_sets(businesses: DataFrame) -> DataFrame:
    """Return each categorized business with its sorted, deduplicated ``category_set``."""
    by_business = explode_categories(businesses).groupBy("business_id")
    return by_business.agg(
        F.sort_array(F.collect_set("category")).alias("category_set")
    )


def join_business_totals(totals: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner join categorized listings to their totals on ``business_id``.

    Unknown and unreviewed businesses are dropped, and duplicate listings duplicate their totals.
    """
    return join_skewed(filter_categorized(businesses), totals, "business_id")


def business_category_totals(
    reviews: DataFrame, businesses: DataFrame, *keys: str
) -> DataFrame:
    """Return star totals per listing and category, also grouped by the review columns ``keys``."""
    return explode_categories(
        join_business_totals(star_totals(reviews, *keys), businesses)
    )


def average_by_category(
    totals: DataFrame, businesses: DataFrame, include_unreviewed: bool = False
) -> DataFrame:
    """Aggregate per-business star totals into totals and ``avg_stars`` per category."""
    if not include_unreviewed:
        return sum_star_totals(
            explode_categories(join_business_totals(totals, businesses)), "category"
        )
    listings = join_skewed(
        filter_categorized(businesses), totals, "business_id", "left"
    )
    return sum_star_totals(explode_categories(listings), "category").fillna(0)


def category_average(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the review-weighted ``avg_stars`` of each reviewed category, not a mean of means."""
    return average_by_category(star_totals(reviews), businesses)


def category_average_all(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Like :func:`category_average`, but include unreviewed categories with a mean of 0."""
    return average_by_category(
        star_totals(reviews), businesses, include_unreviewed=True
    )


def top_categories(reviews: DataFrame, businesses: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` categories by unrounded mean, then name, regardless of review count."""
    return top_k(category_average(reviews, businesses), _category_sort_order(), n)


def category_report(
    reviews: DataFrame,
    businesses: DataFrame,
    n: int,
    rounding: str = "binary",
    include_unreviewed: bool = False,
) -> DataFrame:
    """Return the top ``n`` categories, with their means rounded to one decimal place."""
    averages = average_by_category(star_totals(reviews), businesses, include_unreviewed)
    return report_top_categories(averages, n, rounding)


def report_top_categories(averages: DataFrame, n: int, rounding: str) -> DataFrame:
    """Build the rows of :func:`category_report`. Means are ranked before rounding."""
    rounded_avg = round_stars("avg_stars", rounding).alias("avg_stars")
    top_ranked = top_k(averages, _category_sort_order(), n)
    return top_ranked.select("rank", "category", rounded_avg, "stars_sum", "n_reviews")


def rank_categories(averages: DataFrame, *group_cols: str) -> DataFrame:
    """Add a ``rank`` within ``group_cols``, using the sort order of :func:`top_categories`."""
    return rank_all(averages, _category_sort_order(), group_cols, rank_type="int")


def ranking_by_year(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rank categories per year and add each category's rank in the previous calendar year."""
    totals = business_category_totals(filter_dated(reviews), businesses, "review_year")
    ranked = rank_categories(
        sum_star_totals(totals, "review_year", "category"), "review_year"
    )
    prev_year_window = (
        Window.partitionBy("category").orderBy("review_year").rangeBetween(-1, -1)
    )
    return ranked.drop("stars_sum").withColumn(
        "previous_rank", F.max("rank").over(prev_year_window)
    )


def compare_category_rankings(
    reviews: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Compare category means and ranks across two business tables, scanning the reviews once."""
    old, new = (
        listings.select("business_id", "categories", F.lit(label).alias("directory"))
        for listings, label in ((old, "old"), (new, "new"))
    )
    totals = business_category_totals(reviews, old.unionByName(new))
    ranked = rank_categories(
        sum_star_totals(totals, "directory", "category"), "directory"
    )
    return ranked.groupBy("category").agg(
        *(
            F.max(F.when(F.col("directory") == label, F.col(column))).alias(
                f"{label}_{suffix}"
            )
            for column, suffix in (("avg_stars", "avg"), ("rank", "rank"))
            for label in ("old", "new")
        )
    )


def top_categories_per_city(
    reviews: DataFrame, businesses: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` categories per city. A review counts in each matching listing's city."""
    totals = business_category_totals(reviews, filter_not_null(businesses, "city"))
    averages = sum_star_totals(totals, "city", "category")
    top_ranked = top_k_per_group(averages, ["city"], _category_sort_order(), k)
    return top_ranked.select("city", "rank", "category", "n_reviews", "avg_stars")


def top_businesses_per_category(
    reviews: DataFrame, businesses: DataFrame, k: int, threshold: int
) -> DataFrame:
    """Return the top ``k`` businesses per category among those with over ``threshold`` ratings."""
    above_threshold = with_avg_stars(
        star_totals(reviews).filter(F.col("n_reviews") > threshold)
    )
    exploded = explode_categories(join_business_totals(above_threshold, businesses))
    candidates = exploded.select(
        "category", "business_id", "n_reviews", "avg_stars"
    ).distinct()
    top_ranked = top_k_per_group(
        candidates, ["category"], [F.desc("avg_stars"), "business_id"], k
    )
    return top_ranked.select(
        "category", "rank", "business_id", "n_reviews", "avg_stars"
    )


def join_categories(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join each row to every distinct ``category`` of its business.

    Memberships are grouped by more columns than the join key, so the join adds a separate shuffle.
    This plan shape lets adaptive query execution (AQE) split partitions skewed by a hot key.
    """
    return df.join(category_memberships(businesses), "business_id")


def top_users_per_category(
    reviews: DataFrame, businesses: DataFrame, k: int
) -> DataFrame:
    """Return each category's ``k`` most active users and the fraction of their reviews in it."""
    user_reviews = filter_not_null(reviews, "user_id")
    by_user = join_categories(user_reviews, businesses).groupBy("category", "user_id")
    counts = by_user.agg(F.count("*").alias("n_reviews"))
    top_ranked = top_k_per_group(
        counts, ["category"], [F.desc("n_reviews"), "user_id"], k
    )
    user_totals = reviews_per_user(user_reviews).withColumnRenamed(
        "n_reviews", "n_overall"
    )
    share = F.col("n_reviews") / F.col("n_overall")
    return top_ranked.join(user_totals, "user_id").select(
        "category", "rank", "user_id", "n_reviews", share.alias("user_share")
    )


def category_profile(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return business, review and exact distinct user counts and rating statistics per category.

    ``avg_stars`` and ``median_stars`` weight reviews equally; ``avg_business_stars`` weights
    businesses equally.
    """
    memberships = stage_table(category_memberships(businesses))
    ratings = (
        memberships.join(with_avg_stars(star_totals(reviews)), "business_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_businesses"),
            F.sum("n_reviews").alias("n_reviews"),
            (F.sum("stars_sum") / F.sum("n_reviews")).alias("avg_stars"),
            F.avg("avg_stars").alias("avg_business_stars"),
        )
    )
    user_counts = (
        filter_rated(reviews)
        .join(memberships, "business_id")
        .groupBy("category")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    medians = _median_stars(
        star_totals(reviews, "stars")
        .join(memberships, "business_id")
        .groupBy("category", "stars")
        .agg(F.sum("n_reviews").alias("n_reviews"))
    )
    return (
        ratings.join(user_counts, "category", "left")
        .join(medians, "category", "left")
        .fillna(0, ["n_reviews", "n_users"])
        .select(
            "category",
            "n_businesses",
            "n_reviews",
            "n_users",
            "avg_stars",
            "median_stars",
            "avg_business_stars",
        )
    )


def _median_stars(histogram: DataFrame) -> DataFrame:
    """Compute the exact median per category from a histogram of ``n_reviews`` by ``stars``."""
    cumulative = running_total(
        histogram, ["stars"], F.col("n_reviews"), "n_up_to", ["category"]
    )
    totals = cumulative.groupBy("category").agg(F.sum("n_reviews").alias("n_all"))
    midpoint_offset = 2 * F.col("n_up_to") - F.col("n_all")
    lower = F.min(F.when(midpoint_offset >= 0, F.col("stars")))
    upper = F.min(F.when(midpoint_offset > 0, F.col("stars")))
    return (
        join_skewed(cumulative, totals, "category")
        .groupBy("category")
        .agg((lower / 2 + upper / 2).alias("median_stars"))
    )


def category_pair_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the business count, review count and mean rating per co-occurring category pair.

    Businesses are pre-aggregated by category set, so pairs are generated once per distinct set
    rather than per business or review.
    """
    sums = [
        F.sum(name).alias(name) for name in ("n_businesses", "stars_sum", "n_reviews")
    ]
    set_totals = (
        category_sets(businesses)
        .join(star_totals(reviews), "business_id", "left")
        .fillna(0, ["n_reviews"])
        .withColumn("n_businesses", F.lit(1))
        .groupBy("category_set")
        .agg(*sums)
    )
    pair_totals = (
        set_totals.select(
            "*", F.posexplode("category_set").alias("n_earlier", "category_b")
        )
        .withColumn(
            "category_a", F.explode(F.slice("category_set", 1, F.col("n_earlier")))
        )
        .groupBy("category_a", "category_b")
        .agg(*sums)
    )
    return with_avg_stars(pair_totals).drop("stars_sum")


def frequent_category_sets(
    businesses: DataFrame, min_businesses: int = 3, support_denominator: int = 500
) -> DataFrame:
    """Mine frequent category itemsets with parallel FP-growth.

    An itemset must occur in at least ``min_businesses`` businesses and have a support of at least
    ``1 / support_denominator`` among categorized businesses.
    """
    baskets = checkpoint(category_sets(businesses).select("category_set"))
    n_baskets = baskets.count()
    min_count = max(min_businesses, math.ceil(n_baskets / support_denominator))
    # FP-growth converts minSupport back to a count; subtract 0.5 to absorb floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(n_baskets, 1))
    itemsets = (
        FPGrowth(itemsCol="category_set", minSupport=min_support)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.sort_array("items").alias("category_set"),
        F.col("freq").alias("n_businesses"),
        (F.col("freq") / n_baskets).alias("support"),
    )


def join_coverage(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Report whether the ranking join drops or duplicates each business ID in either input."""
    listings = businesses.select(
        "business_id", has_categories(F.col("categories")).alias("categorized")
    )
    status = (
        F.when(F.col("n_listings") == 0, "unknown_business")
        .when(F.col("n_reviews") == 0, "unreviewed")
        .when(F.col("n_categorized") == 0, "no_categories")
        .when(F.col("n_categorized") > 1, "counted_again")
        .otherwise("ok")
    )
    return (
        reviews.select("business_id")
        .unionByName(listings, allowMissingColumns=True)
        .groupBy("business_id")
        .agg(
            F.count_if(F.isnull("categorized")).alias("n_reviews"),
            F.count("categorized").alias("n_listings"),
            F.count_if("categorized").alias("n_categorized"),
        )
        .withColumn("status", status)
    )


def _category_sort_order() -> list[Column]:
    return [F.desc("avg_stars"), F.asc("category")]
