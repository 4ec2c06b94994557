"""Rankings and profiles of business categories."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.stars import round_stars
from starsift.operators import categories as operators
from starsift.operators.reviews import star_totals
from starsift.plans import sql_terms as sql
from starsift.plans.defaults import BUSY_THRESHOLD, TOP
from starsift.sources.exports import BUSINESS_ID, CATEGORIES, parse_valid_records
from starsift.sources.tables import Tables

_COUNTED = f"{sql.RATED_REVIEWS} JOIN {sql.pieces()} USING (business_id)"
_MEAN = "sum(stars) / count(stars)"
_STAR_TOTALS = f"""(
    SELECT business_id, sum(stars) AS stars_sum, count(*) AS n_reviews
    FROM {sql.RATED_REVIEWS} GROUP BY business_id)"""


def with_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business listings with a non-empty ``categories`` field."""
    return operators.filter_categorized(Tables(spark, folder).businesses)


WITH_CATEGORIES_SQL = "FROM businesses WHERE categories <> ''"


def split_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each listing into one row per category, with its position in the original list."""
    listings = Tables(spark, folder).businesses.select("business_id", "categories")
    return operators.explode_categories(listings)


SPLIT_CATEGORIES_SQL = f"SELECT business_id, piece_no, category FROM {sql.pieces()}"


def join_business_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join categorized listings with per-business star totals."""
    tables = Tables(spark, folder)
    return operators.join_business_totals(
        star_totals(tables.reviews), tables.businesses
    )


JOIN_BUSINESS_TOTALS_SQL = (
    f"FROM ({WITH_CATEGORIES_SQL}) JOIN {_STAR_TOTALS} USING (business_id)"
)


def business_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the star totals per business and category that feed the category ranking."""
    tables = Tables(spark, folder)
    totals = operators.business_category_totals(tables.reviews, tables.businesses)
    return totals.select(
        "business_id", "piece_no", "category", "stars_sum", "n_reviews"
    )


BUSINESS_CATEGORY_TOTALS_SQL = f"""
    FROM ({SPLIT_CATEGORIES_SQL}) JOIN {_STAR_TOTALS} USING (business_id)"""


def category_average(spark: SparkSession, folder: str) -> DataFrame:
    """Rank reviewed categories by review-weighted average rating."""
    tables = Tables(spark, folder)
    averages = operators.category_average(tables.reviews, tables.businesses)
    return operators.rank_categories(
        averages.withColumn("rounded_stars", round_stars("avg_stars"))
    )


CATEGORY_AVERAGE_SQL = f"""
    SELECT category, sum(stars) AS stars_sum, count(*) AS n_reviews, {_MEAN} AS avg_stars,
           {sql.round_to_one_decimal("avg_stars")} AS rounded_stars,
           row_number() OVER (ORDER BY avg_stars DESC, category)::INTEGER AS rank
    FROM {_COUNTED} GROUP BY category"""


def category_average_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all listed categories by average rating (0 if unreviewed), with half-up rounding."""
    tables = Tables(spark, folder)
    averages = operators.category_average_all(tables.reviews, tables.businesses).drop(
        "stars_sum"
    )
    rounded = averages.withColumn("rounded_stars", round_stars("avg_stars", "half_up"))
    return operators.rank_categories(rounded)


CATEGORY_AVERAGE_ALL_SQL = f"""
    SELECT category, count(stars) AS n_reviews, coalesce({_MEAN}, 0) AS avg_stars,
           round(avg_stars::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS rounded_stars,
           row_number() OVER (ORDER BY avg_stars DESC, category)::INTEGER AS rank
    FROM {sql.pieces()} LEFT JOIN {sql.RATED_REVIEWS} USING (business_id) GROUP BY category"""


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-rated categories with their unrounded average ratings."""
    tables = Tables(spark, folder)
    return operators.top_categories(tables.reviews, tables.businesses, TOP)


TOP_CATEGORIES_SQL = f"""
    SELECT * EXCLUDE (rounded_stars) FROM ({CATEGORY_AVERAGE_SQL}) WHERE rank <= {TOP}"""


def category_ranking_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories within each year and include each category's previous-year rank."""
    tables = Tables(spark, folder)
    return operators.ranking_by_year(tables.reviews, tables.businesses)


CATEGORY_RANKING_BY_YEAR_SQL = f"""
    WITH ranked AS (
        SELECT {sql.YEAR} AS review_year, category, count(*) AS n_reviews, {_MEAN} AS avg_stars,
               row_number() OVER (PARTITION BY review_year ORDER BY avg_stars DESC, category)
                   ::INTEGER AS rank
        FROM {_COUNTED} WHERE review_year IS NOT NULL GROUP BY review_year, category)
    SELECT ranked.*, earlier.rank AS previous_rank
    FROM ranked LEFT JOIN ranked earlier
      ON earlier.category = ranked.category AND earlier.review_year = ranked.review_year - 1"""


def category_ranking_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare category averages and ranks between the businesses table and the newer export."""
    tables = Tables(spark, folder)
    new_listings = parse_valid_records(tables.business_lines, (BUSINESS_ID, CATEGORIES))
    return operators.compare_category_rankings(
        tables.reviews, tables.businesses, new_listings
    )


CATEGORY_RANKING_SHIFT_SQL = f"""
    SELECT category, avg_stars AS old_avg, new_avg, rank AS old_rank, new_rank
    FROM ({CATEGORY_AVERAGE_SQL}) FULL JOIN (
        SELECT category, {_MEAN} AS new_avg,
               row_number() OVER (ORDER BY new_avg DESC, category)::INTEGER AS new_rank
        FROM {sql.RATED_REVIEWS} JOIN {sql.pieces(sql.GOOD_BUSINESSES)} USING (business_id)
        GROUP BY category
    ) USING (category)"""


def top_categories_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's top categories by review-weighted average rating."""
    tables = Tables(spark, folder)
    return operators.top_categories_per_city(tables.reviews, tables.businesses, TOP)


TOP_CATEGORIES_PER_CITY_SQL = f"""
    SELECT city,
           row_number() OVER (PARTITION BY city ORDER BY {_MEAN} DESC, category)::INTEGER AS rank,
           category, count(*) AS n_reviews, {_MEAN} AS avg_stars
    FROM {_COUNTED} WHERE city IS NOT NULL GROUP BY city, category QUALIFY rank <= {TOP}"""


def top_businesses_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's top-rated businesses with more than ``BUSY_THRESHOLD`` ratings."""
    tables = Tables(spark, folder)
    return operators.top_businesses_per_category(
        tables.reviews, tables.businesses, TOP, BUSY_THRESHOLD
    )


TOP_BUSINESSES_PER_CATEGORY_SQL = f"""
    SELECT category,
           row_number() OVER (PARTITION BY category ORDER BY {_MEAN} DESC, business_id)
               ::INTEGER AS rank,
           business_id, count(*) AS n_reviews, {_MEAN} AS avg_stars
    FROM {sql.RATED_REVIEWS} JOIN {sql.MEMBERSHIPS} USING (business_id)
    GROUP BY category, business_id HAVING count(*) > {BUSY_THRESHOLD} QUALIFY rank <= {TOP}"""


def top_users_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's most active users and the share of their reviews in that category."""
    tables = Tables(spark, folder)
    return operators.top_users_per_category(tables.reviews, tables.businesses, TOP)


TOP_USERS_PER_CATEGORY_SQL = f"""
    SELECT category,
           row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, user_id)
               ::INTEGER AS rank,
           user_id, count(*) AS n_reviews, count(*) / any_value(n_overall) AS user_share
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_overall FROM reviews)
    JOIN {sql.MEMBERSHIPS} USING (business_id)
    WHERE user_id IS NOT NULL GROUP BY category, user_id QUALIFY rank <= {TOP}"""


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return business, review and user counts and rating statistics per category.

    The statistics are the mean, the median and the mean of per-business averages.
    """
    tables = Tables(spark, folder)
    return operators.category_profile(tables.reviews, tables.businesses)


CATEGORY_PROFILE_SQL = f"""
    FROM (
        SELECT category, count(DISTINCT business_id) AS n_businesses, count(stars) AS n_reviews,
               count(DISTINCT user_id) AS n_users, avg(stars) AS avg_stars,
               median(stars) AS median_stars
        FROM {sql.MEMBERSHIPS} LEFT JOIN {sql.RATED_REVIEWS} USING (business_id) GROUP BY category
    ) JOIN (
        SELECT category, avg(stars_sum / n_reviews) AS avg_business_stars
        FROM {sql.MEMBERSHIPS} LEFT JOIN {_STAR_TOTALS} USING (business_id) GROUP BY category
    ) USING (category)"""


def category_pair_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business count and average rating for each pair of co-occurring categories."""
    tables = Tables(spark, folder)
    return operators.category_pair_ratings(tables.reviews, tables.businesses)


CATEGORY_PAIR_RATINGS_SQL = f"""
    SELECT a.category AS category_a, b.category AS category_b,
           count(DISTINCT business_id) AS n_businesses, count(stars) AS n_reviews,
           avg(stars) AS avg_stars
    FROM {sql.MEMBERSHIPS} a JOIN {sql.MEMBERSHIPS} b USING (business_id)
    LEFT JOIN {sql.RATED_REVIEWS} USING (business_id)
    WHERE a.category < b.category GROUP BY ALL"""


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of business categories, of any size."""
    return operators.frequent_category_sets(Tables(spark, folder).businesses)


FREQUENT_CATEGORY_SETS_SQL = f"""
    WITH RECURSIVE members AS (
        SELECT *, count(DISTINCT business_id) OVER () AS n FROM {sql.MEMBERSHIPS}),
    holders AS (
        SELECT business_id, [category] AS category_set, n FROM members
        QUALIFY count(*) OVER (PARTITION BY category) >= greatest(3, n / 500)
        UNION ALL
        SELECT business_id, list_append(category_set, category), n
        FROM holders JOIN members USING (business_id, n) WHERE category > category_set[-1]
        QUALIFY count(*) OVER (PARTITION BY category_set, category) >= greatest(3, n / 500))
    SELECT category_set, count(*) AS n_businesses, count(*) / any_value(n) AS support
    FROM holders GROUP BY category_set"""


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which businesses and reviews the category ranking join drops or duplicates."""
    tables = Tables(spark, folder)
    return operators.join_coverage(tables.reviews, tables.businesses)


JOIN_COVERAGE_SQL = """
    SELECT business_id, coalesce(reviewed, 0) AS n_reviews, coalesce(listed, 0) AS n_listings,
           coalesce(categorized, 0) AS n_categorized,
           CASE WHEN n_listings = 0 THEN 'unknown_business' WHEN n_reviews = 0 THEN 'unreviewed'
                WHEN n_categorized = 0 THEN 'no_categories'
                WHEN n_categorized > 1 THEN 'counted_again' ELSE 'ok' END AS status
    FROM (SELECT business_id, count(*) AS reviewed FROM reviews GROUP BY ALL)
    FULL JOIN (
        SELECT business_id, count(*) AS listed, count(nullif(categories, '')) AS categorized
        FROM businesses GROUP BY ALL
    ) USING (business_id)"""
