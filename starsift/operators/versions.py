"""Deduplication and upserts for versioned review and business records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keep the most recently received record; the other columns are deterministic tie-breakers.
_REVIEW_PRECEDENCE = ("received_at", "stars", "date", "user_id", "business_id", "text")
_LISTING_PRECEDENCE = ("categories", "name", "city")


def deduplicate_by_precedence(
    df: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Return the highest-precedence row per ``key`` as a ``version`` struct.

    Null sorts lowest and NaN highest. Partial aggregation drops superseded versions before the
    shuffle, however many a key has.
    """
    return df.groupBy(key).agg(F.max(F.struct(*precedence)).alias("version"))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review, with all fields from the same row."""
    latest = deduplicate_by_precedence(reviews, "review_id", _REVIEW_PRECEDENCE)
    return latest.select("review_id", "version.*").select(*reviews.columns)


def upsert_listings(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert each business's last line in ``source`` into ``target``, giving one row per business.

    ``outcome`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if the business is absent
    from ``source``.
    """
    old = deduplicate_by_precedence(target, "business_id", _LISTING_PRECEDENCE).toDF(
        "business_id", "old"
    )
    new = deduplicate_by_precedence(
        source, "business_id", ("line_id", *_LISTING_PRECEDENCE)
    ).select("business_id", F.col("version").dropFields("line_id").alias("new"))
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    version = F.coalesce("new", "old")
    return old.join(new, "business_id", "full").select(
        "business_id",
        *(version[name].alias(name) for name in ("name", "city", "categories")),
        outcome.alias("outcome"),
    )
