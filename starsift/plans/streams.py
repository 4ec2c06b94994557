"""Streaming job plans. Each job processes all available files of a table, then stops."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.upserts import split_by_arrival_date
from starsift.plans import categories, reports
from starsift.plans import sql_terms as sql
from starsift.plans.defaults import (
    BATCH_BYTES_PER_CORE,
    BATCH_CUTOFFS,
    BUSY_THRESHOLD,
    REPORT_YEAR,
    TOP,
)
from starsift.sources.tables import Tables
from starsift.streaming.activity import BusyBusinessAlerts, MonthlyRatings, UserSessions
from starsift.streaming.feeds import read_line_stream, read_review_stream
from starsift.streaming.ingest import RedeliveryFilter, ReviewIngest
from starsift.streaming.reports import LiveCategoryRanking, LiveProfile
from starsift.workspace import new_folder


def stream_review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw review lines into a typed table, quarantine invalid ones and return row counts."""
    job = ReviewIngest(spark, new_folder(spark, "ingest"))
    path = Tables(spark, folder).path("review_lines")
    return job.catch_up(read_line_stream(spark, path, _max_batch_bytes(spark)))


STREAM_REVIEW_INGEST_SQL = f"""
    SELECT if(good, date[1:4], 'rejected') AS period, count(*) AS n_lines,
           sum(stars) FILTER (good) AS stars_sum
    FROM (SELECT *, {sql.IS_GOOD_REVIEW} AS good FROM {sql.REVIEW_RECORDS}) GROUP BY period"""


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered reviews, emitting each version of a review once."""
    return RedeliveryFilter(spark, new_folder(spark, "versions")).catch_up(
        _read_reviews_stream(spark, folder)
    )


STREAM_DROP_REDELIVERIES_SQL = "SELECT DISTINCT * EXCLUDE (received_at) FROM reviews"


def stream_review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the review profile as reviews arrive."""
    stopwords = Tables(spark, folder).stopwords
    job = LiveProfile(
        spark, new_folder(spark, "profile"), stopwords, REPORT_YEAR, TOP, TOP
    )
    return job.catch_up(_read_reviews_stream(spark, folder))


STREAM_REVIEW_PROFILE_SQL = reports.REVIEW_PROFILE_SQL


def stream_category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the category ranking as reviews arrive."""
    job = LiveCategoryRanking(
        spark, new_folder(spark, "ranking"), Tables(spark, folder).businesses
    )
    return job.catch_up(_read_reviews_stream(spark, folder))


STREAM_CATEGORY_RANKING_SQL = f"""
    SELECT * EXCLUDE (rounded_stars) FROM ({categories.CATEGORY_AVERAGE_SQL})"""


def stream_busy_business_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per business when its review count first exceeds ``BUSY_THRESHOLD``.

    The table's files may not be ordered by ``received_at``, so rows are replayed in batches
    split by ranges of that column.
    """
    job = BusyBusinessAlerts(spark, new_folder(spark, "alerts"), BUSY_THRESHOLD)
    arrivals = Tables(spark, folder).reviews.select("business_id", "received_at")
    return job.replay(split_by_arrival_date(arrivals, BATCH_CUTOFFS).values())


STREAM_BUSY_BUSINESS_ALERTS_SQL = f"""
    SELECT business_id, min(received_at) AS first_received_at,
           list(received_at ORDER BY received_at)[{BUSY_THRESHOLD + 1}] AS crossed_at
    FROM reviews WHERE business_id IS NOT NULL
    GROUP BY business_id HAVING count(*) > {BUSY_THRESHOLD}"""


def stream_monthly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly review counts and average ratings per business, including late data."""
    return MonthlyRatings(spark, new_folder(spark, "months")).catch_up(
        _read_reviews_stream(spark, folder)
    )


STREAM_MONTHLY_RATINGS_SQL = f"""
    SELECT business_id, date[1:7] AS review_month, count(*) AS n_reviews,
           count(*) FILTER (strftime(received_at, '%Y-%m') > date[1:7]) AS n_late,
           avg({sql.FINITE_STARS}) AS avg_stars
    FROM reviews WHERE business_id IS NOT NULL AND {sql.DAY} IS NOT NULL GROUP BY ALL"""


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the review stream by user."""
    return UserSessions(spark, new_folder(spark, "sessions")).catch_up(
        _read_reviews_stream(spark, folder)
    )


STREAM_USER_SESSIONS_SQL = """
    WITH timed AS (
        SELECT *, TRY_CAST(date AS TIMESTAMP) AS written,
               written - lag(written) OVER (PARTITION BY user_id ORDER BY written) AS pause
        FROM reviews WHERE user_id IS NOT NULL AND written::VARCHAR = date AND length(date) = 19),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                      OVER (PARTITION BY user_id ORDER BY written) AS session_no
        FROM timed)
    SELECT user_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_reviews,
           count(DISTINCT business_id) AS n_businesses
    FROM numbered GROUP BY user_id, session_no"""


def _read_reviews_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_review_stream(
        spark, Tables(spark, folder).path("reviews"), _max_batch_bytes(spark)
    )


def _max_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
