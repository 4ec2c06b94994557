"""Star rating prediction from review text using bag-of-words ridge regression."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.stars import MIDDLE_STARS, clip_stars
from starsift.functions.text import words
from starsift.models.ratings import clip_ratings
from starsift.operators.reviews import filter_rated, split_at_year
from starsift.operators.stopwords import remove_stopwords_from_lists
from starsift.workspace import shared_scan

# The penalty acts like this many pseudo-observations, so it weakens as the training set grows.
_RIDGE_PENALTY = 2.0
_ITERATIONS = 30


@dataclass(frozen=True)
class TextStarsModel:
    """A linear model on binary word features. Falls back to ``mean`` if labels were constant."""

    mean: float
    stopwords: DataFrame
    regression: LinearRegressionModel | None = None

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``predicted_stars``, from 1 to 5, based only on the words in ``text``."""
        if self.regression is None:
            return reviews.withColumn("predicted_stars", F.lit(self.mean))
        examples = _with_features(reviews, self.stopwords, self.regression.numFeatures)
        predicted_stars = clip_stars(F.col("prediction")).alias("predicted_stars")
        return self.regression.transform(examples).select(
            *reviews.columns, predicted_stars
        )


def fit_text_stars(
    reviews: DataFrame, stopwords: DataFrame, n_features: int = 1 << 18
) -> TextStarsModel:
    """Fit a ridge regression model on the full text of all rated reviews.

    Words are hashed into ``n_features`` buckets, so no vocabulary has to be built or collected.
    """
    training = _with_features(
        clip_ratings(reviews).select("stars", "text"), stopwords, n_features
    )
    with shared_scan(training, ["stars", "features"]) as examples:
        n_reviews, mean, stddev = examples.agg(
            F.count("*"), F.avg("stars"), F.std("stars")
        ).first()
        if not stddev:
            return TextStarsModel(mean or MIDDLE_STARS, stopwords)
        ridge = LinearRegression(
            labelCol="stars",
            regParam=_RIDGE_PENALTY / n_reviews,
            standardization=False,
            solver="l-bfgs",
            maxIter=_ITERATIONS,
        )
        return TextStarsModel(mean, stopwords, ridge.fit(examples))


def predict_stars_from_text(
    reviews: DataFrame, stopwords: DataFrame, first_test_year: int
) -> DataFrame:
    """Train on rated reviews before ``first_test_year`` and predict those from that year on."""
    training, test = split_at_year(filter_rated(reviews), first_test_year)
    predictions = fit_text_stars(training, stopwords).predict(test)
    return predictions.select("review_id", "stars", "predicted_stars")


def _with_features(
    reviews: DataFrame, stopwords: DataFrame, n_features: int
) -> DataFrame:
    tokenized = remove_stopwords_from_lists(
        reviews.withColumn("words", words("text")), stopwords
    )
    hashing_tf = HashingTF(
        numFeatures=n_features, binary=True, inputCol="words", outputCol="present"
    )
    return Normalizer(inputCol="present", outputCol="features").transform(
        hashing_tf.transform(tokenized)
    )
