"""Approximate queries backed by fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.extracts import store_user_summaries
from starsift.operators import sketches
from starsift.operators.words import explode_words
from starsift.plans.defaults import LENGTH_PERCENTILES
from starsift.sources.tables import Tables
from starsift.workspace import new_folder


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly and cumulative distinct user counts from stored yearly sketches."""
    user_sketches = store_user_summaries(
        Tables(spark, folder).reviews, new_folder(spark, "summaries")
    )
    return sketches.estimate_users_by_year(user_sketches)


def approx_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users per category and year."""
    tables = Tables(spark, folder)
    return sketches.estimate_category_reach(tables.reviews, tables.businesses)


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words with at least 0.5% of all occurrences, without counting the full vocabulary."""
    tables = Tables(spark, folder)
    words = explode_words(tables.review_texts, tables.stopwords)
    return sketches.find_heavy_hitters(words, "word", "est_occurrences")


def approx_hot_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Find businesses with at least 0.5% of all reviews, which could cause partition skew."""
    return sketches.find_heavy_hitters(
        Tables(spark, folder).reviews, "business_id", "est_reviews"
    )


def approx_review_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of review length, in words, for each star rating."""
    return sketches.estimate_length_quantiles(
        Tables(spark, folder).review_texts, LENGTH_PERCENTILES
    )
