"""Model ratings as a global mean plus a business offset and a user offset (bias terms).

The user offset captures how harsh or lenient the user is. Offsets are regularised towards zero to
avoid overfitting to a small number of reviews.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.stars import MIDDLE_STARS, clip_stars
from starsift.operators.links import (
    BUSINESS,
    OTHER_SIDE,
    STEPS_PER_CHECKPOINT,
    USER,
    BipartiteGraph,
)
from starsift.operators.reviews import (
    filter_rated,
    split_at_year,
    star_totals,
    with_avg_stars,
    filter_not_null,
)
from starsift.workspace import checkpoint


@dataclass(frozen=True)
class RatingModel:
    """The global mean rating, plus the star totals and ``offset`` of each business and user."""

    mean: float
    businesses: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars``, from 1 to 5. Unseen users and businesses get a zero offset."""
        with_offsets = pairs
        for side, nodes in ((USER, self.users), (BUSINESS, self.businesses)):
            offsets = nodes.select(side, F.col("offset").alias(f"{side}_offset"))
            with_offsets = with_offsets.join(offsets, side, "left")
        stars = (
            self.mean
            + F.zeroifnull(f"{USER}_offset")
            + F.zeroifnull(f"{BUSINESS}_offset")
        )
        return with_offsets.select(
            *pairs.columns, clip_stars(stars).alias("predicted_stars")
        )


def fit_ratings(
    reviews: DataFrame, iterations: int, shrinkage: float = 5.0
) -> RatingModel:
    """Fit by alternating least squares: each iteration updates business offsets, then user offsets.

    ``shrinkage`` is the regularisation strength, equivalent to that many zero-residual reviews.
    """
    require_at_least(1, iterations=iterations)
    with BipartiteGraph(star_totals(filter_not_null(reviews, USER), USER)) as graph:
        mean_expr = F.coalesce(
            F.sum("stars_sum") / F.sum("n_reviews"), F.lit(MIDDLE_STARS)
        )
        mean = graph.links.agg(mean_expr).first()[0]
        residual = F.col("stars_sum") - F.col("n_reviews") * (mean + F.col("offset"))
        edges, side, fitted = graph.links.withColumn("offset", F.lit(0.0)), BUSINESS, {}
        for remaining in reversed(range(2 * iterations)):
            nodes = edges.groupBy(side).agg(
                F.sum("stars_sum").alias("stars_sum"),
                F.sum("n_reviews").alias("n_reviews"),
                (F.sum(residual) / (F.sum("n_reviews") + shrinkage)).alias("offset"),
            )
            should_checkpoint = remaining == 0 or remaining % STEPS_PER_CHECKPOINT == 1
            fitted[side] = checkpoint(nodes) if should_checkpoint else nodes
            edges, side = (
                graph.send(fitted[side].select(side, "offset"), side),
                OTHER_SIDE[side],
            )
    return RatingModel(mean, fitted[BUSINESS], fitted[USER])


def adjusted_ratings(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each business's raw mean rating and its rating adjusted for reviewer bias."""
    model = fit_ratings(reviews, iterations)
    return with_avg_stars(model.businesses).select(
        BUSINESS,
        "n_reviews",
        "avg_stars",
        (model.mean + F.col("offset")).alias("adjusted_stars"),
    )


def clip_ratings(reviews: DataFrame) -> DataFrame:
    """Return rated reviews with stars clipped to the valid range so outliers can't skew a model."""
    return filter_rated(reviews).withColumn("stars", clip_stars(F.col("stars")))


def predict_ratings(
    reviews: DataFrame, first_test_year: int, iterations: int = 2
) -> DataFrame:
    """Train on years before ``first_test_year`` and predict user-business ratings from then on."""
    training, test = split_at_year(filter_not_null(reviews, USER), first_test_year)
    pairs = with_avg_stars(star_totals(test, USER)).select(
        USER, BUSINESS, F.col("avg_stars").alias("actual_stars")
    )
    return fit_ratings(clip_ratings(training), iterations).predict(pairs)
