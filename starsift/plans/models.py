"""Prediction, recommendation and clustering models trained on reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.models import ratings, topics
from starsift.models.category_suggestions import suggest_categories
from starsift.models.recommendations import recommend_businesses
from starsift.models.segments import segment_users
from starsift.models.text_stars import predict_stars_from_text
from starsift.plans.defaults import FIRST_TEST_YEAR, TOP
from starsift.sources.tables import Tables


def leniency_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's rating, adjusted for user bias and low review counts."""
    return ratings.adjusted_ratings(Tables(spark, folder).reviews)


def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test-period ratings from earlier ones and return actual and predicted values."""
    return ratings.predict_ratings(Tables(spark, folder).reviews, FIRST_TEST_YEAR)


def stars_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test-period ratings from review text and return actual and predicted values."""
    tables = Tables(spark, folder)
    return predict_stars_from_text(
        tables.review_texts, tables.stopwords, FIRST_TEST_YEAR
    )


def business_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each user ten businesses they have not yet reviewed."""
    return recommend_businesses(Tables(spark, folder).reviews, TOP)


def category_from_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category from review text for uncategorized and held-out businesses."""
    tables = Tables(spark, folder)
    return suggest_categories(tables.review_texts, tables.businesses)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by review frequency, rating and review length."""
    return segment_users(Tables(spark, folder).reviews)


def review_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top words of each review topic and each business's topic distribution."""
    tables = Tables(spark, folder)
    return topics.review_topics(tables.review_texts, tables.stopwords)
