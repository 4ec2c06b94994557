"""User segmentation by review count, average rating and average review length."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.reviews import filter_rated, filter_not_null
from starsift.workspace import checkpoint

# K-means converges once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02
_MAX_ITERATIONS = 50


def build_user_features(reviews: DataFrame) -> DataFrame:
    """Aggregate each user's rated reviews into a count, mean stars and mean character length."""
    return (
        filter_not_null(filter_rated(reviews), "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("stars").alias("avg_stars"),
            F.avg(F.zeroifnull(F.length("text"))).alias("avg_chars"),
        )
    )


def segment_users(reviews: DataFrame, n_segments: int = 5, seed: int = 7) -> DataFrame:
    """Return each user's features with a ``segment`` assigned by k-means.

    Counts and lengths are log-transformed, and all three features are scaled to unit variance.
    Constant features are excluded from clustering.
    """
    users = checkpoint(build_user_features(reviews))
    features = [F.log("n_reviews"), F.col("avg_stars"), F.log1p("avg_chars")]
    feature_stats = users.agg(*map(_feature_stats, features)).first()
    scaled_features = [
        F.zeroifnull((feature - stats.mean) / stats.deviation)
        for feature, stats in zip(features, feature_stats, strict=True)
        if stats.varies and 0 < stats.deviation < math.inf
    ]
    if not scaled_features:
        return users.withColumn("segment", F.lit(0))
    training = users.withColumn("features", F.array(*scaled_features))
    model = KMeans(
        k=n_segments,
        seed=seed,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="segment",
    ).fit(training)
    return model.transform(training).drop("features")


def _feature_stats(habit: Column) -> Column:
    return F.struct(
        F.avg(habit).alias("mean"),
        F.stddev_pop(habit).alias("deviation"),
        (F.min(habit) < F.max(habit)).alias("varies"),
    )
