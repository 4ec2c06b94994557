"""Gap-based sessionization of each user's reviews.

The intermediate format is a span: ``(user_id, first_date, last_date, business_id, n_reviews)``,
where the dates are the session bounds. A single review is also a span, and merging spans produces
spans, so a late-arriving review can merge two sessions without rereading earlier reviews.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.dates import review_time
from starsift.operators.reviews import filter_not_null
from starsift.operators.skew import join_skewed

SPANS_SCHEMA = "user_id string, first_date string, last_date string, business_id string, n_reviews bigint"
_SESSION_KEYS = ("user_id", "first_date", "last_date")


def review_spans(reviews: DataFrame) -> DataFrame:
    """Return one span per review with a non-null user id and a valid timestamp."""
    valid_reviews = filter_not_null(reviews, "user_id").filter(
        review_time("date").isNotNull()
    )
    return valid_reviews.select(
        "user_id",
        F.col("date").alias("first_date"),
        F.col("date").alias("last_date"),
        "business_id",
        F.lit(1).cast("bigint").alias("n_reviews"),
    )


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's spans that are at most ``gap_minutes`` apart.

    Spans are bucketed by start time into slots of ``gap_minutes``. Spans in the same slot always
    merge, so the window processes one row per slot and its size is bounded by the time range
    rather than by the user's review volume.
    """
    require_at_least(1, gap_minutes=gap_minutes)
    gap_seconds = 60 * gap_minutes
    bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    bucketed = spans.groupBy(
        "user_id",
        F.floor(_to_epoch_seconds("first_date") / gap_seconds).alias("slot"),
        "business_id",
    ).agg(*bounds, F.sum("n_reviews").alias("n_reviews"))

    user_window = Window.partitionBy("user_id").orderBy("slot")
    prior = user_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_time = _to_epoch_seconds("first_date") - F.max(
        _to_epoch_seconds("last_date")
    ).over(prior)
    session_window = Window.partitionBy("user_id", "session_no")
    slots = (
        bucketed.groupBy("user_id", "slot")
        .agg(*bounds)
        .withColumn("starts_session", idle_time > gap_seconds)
        .withColumn("session_no", F.count_if("starts_session").over(user_window))
        .select(
            "user_id",
            "slot",
            F.min("first_date").over(session_window).alias("first_date"),
            F.max("last_date").over(session_window).alias("last_date"),
        )
    )
    return (
        join_skewed(
            bucketed.drop("first_date", "last_date"), slots, ["user_id", "slot"]
        )
        .groupBy(*_SESSION_KEYS, "business_id")
        .agg(F.sum("n_reviews").alias("n_reviews"))
    )


def summarize_sessions(merged_spans: DataFrame) -> DataFrame:
    """Aggregate merged spans to one row per session, with review and distinct business counts."""
    return merged_spans.groupBy(*_SESSION_KEYS).agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.count("business_id").alias("n_businesses"),
    )


def _to_epoch_seconds(date_col: str) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_diff("second", epoch, F.col(date_col).try_cast("timestamp_ntz"))
