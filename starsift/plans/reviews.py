"""Counts, ratings and histories of users and businesses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import workspace
from starsift.functions import dates, stars
from starsift.operators import history
from starsift.operators import reviews as operators
from starsift.plans import sql_terms as sql
from starsift.plans.defaults import BUSY_THRESHOLD, REPORT_YEAR, TOP
from starsift.sources.tables import Tables


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Select the user ID, business ID and star rating of each review."""
    fields = ["user_id", "business_id", "stars"]
    return operators.project_fields(Tables(spark, folder).reviews, fields)


PROJECT_FIELDS_SQL = "SELECT user_id, business_id, stars FROM reviews"


def review_year(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each review's year, or null if its date does not start with a year."""
    year = dates.review_year("date").alias("review_year")
    return Tables(spark, folder).reviews.select("review_id", "date", year)


REVIEW_YEAR_SQL = f"SELECT review_id, date, {sql.YEAR} AS review_year FROM reviews"


def filter_year(spark: SparkSession, folder: str) -> DataFrame:
    """Filter reviews to the report year."""
    return operators.filter_year(Tables(spark, folder).reviews, REPORT_YEAR)


FILTER_YEAR_SQL = f"FROM reviews WHERE {sql.YEAR} = {REPORT_YEAR}"


def count_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Count all reviews."""
    return operators.count_reviews(Tables(spark, folder).reviews)


COUNT_REVIEWS_SQL = "SELECT count(*) AS n_reviews FROM reviews"


def count_reviews_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reviews in the report year."""
    return operators.count_reviews_in_year(Tables(spark, folder).reviews, REPORT_YEAR)


COUNT_REVIEWS_IN_YEAR_SQL = f"SELECT count(*) AS n_reviews {FILTER_YEAR_SQL}"


def count_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact number of distinct users."""
    return operators.count_distinct_users(Tables(spark, folder).reviews)


COUNT_DISTINCT_USERS_SQL = (
    "SELECT count(*) AS n_users FROM (SELECT DISTINCT user_id FROM reviews)"
)


def shared_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Count all reviews, report-year reviews and distinct users from a single scan."""
    with workspace.shared_scan(
        Tables(spark, folder).reviews, ["user_id", "date"]
    ) as reviews:
        counts = {
            "reviews": operators.count_reviews(reviews),
            "reviews_in_year": operators.count_reviews_in_year(reviews, REPORT_YEAR),
            "users": operators.count_distinct_users(reviews),
        }
        total_df, year_df, users_df = (
            df.select(F.lit(name), "*") for name, df in counts.items()
        )
        return workspace.checkpoint(
            total_df.union(year_df).union(users_df).toDF("counted", "amount")
        )


SHARED_SCAN_SQL = f"""
    SELECT 'reviews' AS counted, ({COUNT_REVIEWS_SQL}) AS amount
    UNION ALL SELECT 'reviews_in_year', ({COUNT_REVIEWS_IN_YEAR_SQL})
    UNION ALL SELECT 'users', ({COUNT_DISTINCT_USERS_SQL})"""


def reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly and overall review counts, distinct users and businesses, and mean rating."""
    return operators.reviews_per_year(Tables(spark, folder).reviews)


REVIEWS_PER_YEAR_SQL = f"""
    SELECT coalesce(year, 'all') AS period, count(*) AS n_reviews,
           count(DISTINCT [user_id]) AS n_users, count(DISTINCT business_id) AS n_businesses,
           avg({sql.FINITE_STARS}) AS avg_stars
    FROM (SELECT *, if({sql.YEAR} IS NULL, 'unknown', date[1:4]) AS year FROM reviews)
    GROUP BY ROLLUP (year)"""


def reviews_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per user and rank users by that count."""
    return operators.rank_users(Tables(spark, folder).reviews)


REVIEWS_PER_USER_SQL = """
    SELECT user_id, count(*) AS n_reviews,
           row_number() OVER (ORDER BY count(*) DESC, user_id NULLS FIRST) AS rank
    FROM reviews GROUP BY user_id"""


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top users by review count."""
    return operators.top_users(Tables(spark, folder).reviews, TOP)


TOP_USERS_SQL = f"""
    SELECT * REPLACE (rank::INTEGER AS rank) FROM ({REVIEWS_PER_USER_SQL}) WHERE rank <= {TOP}"""


def reviews_per_business(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per business."""
    return operators.reviews_per_business(Tables(spark, folder).reviews)


REVIEWS_PER_BUSINESS_SQL = """
    SELECT business_id, count(*) AS n_reviews FROM reviews
    WHERE business_id IS NOT NULL GROUP BY business_id"""


def businesses_over(spark: SparkSession, folder: str) -> DataFrame:
    """Return review counts for businesses with more than ``BUSY_THRESHOLD`` reviews."""
    return operators.filter_busy_businesses(
        Tables(spark, folder).reviews, BUSY_THRESHOLD
    )


BUSINESSES_OVER_SQL = f"{REVIEWS_PER_BUSINESS_SQL} HAVING count(*) > {BUSY_THRESHOLD}"


def business_star_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's review count, star total and average rating."""
    return operators.business_star_totals(Tables(spark, folder).reviews)


BUSINESS_STAR_TOTALS_SQL = f"""
    SELECT business_id, count(*) AS n_reviews, count({sql.FINITE_STARS}) AS n_rated,
           coalesce(sum({sql.FINITE_STARS}), 0) AS stars_sum,
           sum({sql.FINITE_STARS}) / n_rated AS avg_stars
    FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id"""


def round_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's average rating under each rounding mode."""
    rounded_cols = (
        stars.round_stars("avg_stars", mode).alias(f"{mode}_stars")
        for mode in stars.ROUNDING_MODES
    )
    return business_star_totals(spark, folder).select(
        "business_id", "avg_stars", *rounded_cols
    )


ROUND_STARS_SQL = f"""
    SELECT business_id, avg_stars, {sql.round_to_one_decimal("avg_stars")} AS binary_stars,
           round(avg_stars::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS half_up_stars
    FROM ({BUSINESS_STAR_TOTALS_SQL})"""


def review_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users and businesses above each review count, with their share of reviews."""
    return operators.review_concentration(Tables(spark, folder).reviews)


REVIEW_CONCENTRATION_SQL = """
    WITH counts AS (
        SELECT 'user' AS side, count(*) AS n_reviews FROM reviews
        WHERE user_id IS NOT NULL GROUP BY user_id
        UNION ALL
        SELECT 'business', count(*) FROM reviews
        WHERE business_id IS NOT NULL GROUP BY business_id)
    SELECT side, level.n_reviews,
           count(*) FILTER (counts.n_reviews = level.n_reviews) AS n_ids,
           count(*) FILTER (counts.n_reviews > level.n_reviews) AS n_ids_over,
           sum(if(counts.n_reviews > level.n_reviews, counts.n_reviews, 0))
               / sum(counts.n_reviews) AS share_over
    FROM (SELECT DISTINCT * FROM counts) level JOIN counts USING (side) GROUP BY ALL"""


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly retention for user cohorts defined by year of first review."""
    return operators.cohort_retention(Tables(spark, folder).reviews)


USER_COHORT_RETENTION_SQL = f"""
    WITH counted AS (
        SELECT user_id, {sql.YEAR} AS review_year,
               min(review_year) OVER (PARTITION BY user_id) AS cohort_year
        FROM reviews WHERE user_id IS NOT NULL AND review_year IS NOT NULL),
    cohorts AS (SELECT cohort_year, count(DISTINCT user_id) AS size FROM counted GROUP BY ALL)
    SELECT cohort_year, review_year, count(DISTINCT user_id) AS n_users, count(*) AS n_reviews,
           count(DISTINCT user_id) / any_value(size) AS retention
    FROM counted JOIN cohorts USING (cohort_year) GROUP BY ALL"""


def business_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily review counts and cumulative and 90-day rolling average ratings per business."""
    return history.rating_history(Tables(spark, folder).reviews)


BUSINESS_RATING_HISTORY_SQL = f"""
    SELECT DISTINCT business_id, review_day,
           count(*) OVER (PARTITION BY business_id, review_day) AS n_reviews,
           count(*) OVER so_far AS total_reviews, avg(stars) OVER so_far AS avg_stars,
           avg(stars) OVER (so_far RANGE INTERVAL 89 DAYS PRECEDING) AS recent_avg_stars
    FROM (SELECT *, {sql.DAY} AS review_day FROM {sql.RATED_REVIEWS})
    WHERE business_id IS NOT NULL AND review_day IS NOT NULL
    WINDOW so_far AS (PARTITION BY business_id ORDER BY review_day)"""


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a business's review count spikes above its trailing 90-day baseline."""
    return history.review_bursts(Tables(spark, folder).reviews)


REVIEW_BURSTS_SQL = f"""
    SELECT business_id, review_day, count(*) AS n_reviews, n_before,
           count(DISTINCT user_id) AS n_users, avg({sql.FINITE_STARS}) AS avg_stars
    FROM (
        SELECT *, {sql.DAY} AS review_day,
               count(*) OVER (
                   PARTITION BY business_id ORDER BY review_day
                   RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
               ) AS n_before
        FROM reviews WHERE business_id IS NOT NULL AND review_day IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 5 AND 18 * count(*) > n_before"""
