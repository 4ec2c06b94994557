"""Streaming jobs that track business and user review activity."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from starsift.arguments import require_at_least
from starsift.functions.dates import review_day
from starsift.functions.stars import finite_or_null
from starsift.operators.reviews import filter_not_null
from starsift.operators.sessions import (
    SPANS_SCHEMA,
    merge_spans,
    review_spans,
    summarize_sessions,
)
from starsift.sources.batch_table import BatchTable
from starsift.streaming.job import StreamJob
from starsift.streaming.thinning import limit_per_key_in_batch

# Compaction interval, in batches. Between compactions, each batch writes only its changes.
_MAX_PARTS = 16


class BusyBusinessAlerts(StreamJob):
    """Appends one alert per business, in the batch where its review count first exceeds ``n``.

    Batches must arrive in ``received_at`` order; order within a batch does not matter. Only the
    first ``n + 1`` arrivals per business are needed. Tasks pre-filter the rest before any shuffle,
    and keyed state holds the earliest arrivals so far, so a batch touches only its own businesses.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, n: int):
        require_at_least(0, n=n)
        super().__init__(folder)
        schema = "business_id string, first_received_at timestamp_ntz, crossed_at timestamp_ntz"
        self.alerts = BatchTable(spark, f"{folder}/alerts", schema)
        self._n = n

    def transform(self, stream_df: DataFrame) -> DataFrame:
        n, earliest = self._n, F.col("earliest")
        arrivals_df = filter_not_null(stream_df, "business_id", "received_at").select(
            "business_id", "received_at"
        )
        # Spark 4.1 cannot open a second state store in an aggregation task. An equivalent derived
        # key forces a shuffle between the two operators, moving only the batch's busy businesses.
        business_key = F.greatest("business_id", "business_id")
        over_threshold_df = (
            limit_per_key_in_batch(arrivals_df, "business_id", n + 1, "received_at")
            .groupBy("business_id")
            .agg(_collect_n_smallest("received_at", n + 1).alias("earliest"))
            .filter(F.size(earliest) > n)
            .select(business_key, earliest[0], earliest[n])
            .toDF("business_id", "first_received_at", "crossed_at")
        )
        # Update mode re-emits a business in every batch that contains a review for it.
        return over_threshold_df.dropDuplicates(["business_id"])

    def store(self, batch_id: int, batch_df: DataFrame) -> bool:
        return self.alerts.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read()


class MonthlyRatings(StreamJob):
    """Upserts monthly review counts and mean ratings per business, including late reviews."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = (
            "business_id string, review_month string, n_reviews bigint, n_late bigint, "
            "avg_stars double"
        )
        self.months = BatchTable(
            spark, f"{folder}/months", schema, self._newest, _MAX_PARTS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reviews_df = filter_not_null(
            stream_df.withColumn("day", review_day("date")), "business_id", "day"
        )
        is_late = F.col("received_at").cast("date") > F.last_day("day")
        return reviews_df.groupBy(
            "business_id", F.substring("date", 1, 7).alias("review_month")
        ).agg(
            F.count("*").alias("n_reviews"),
            F.count_if(is_late).alias("n_late"),
            F.avg(finite_or_null(F.col("stars"))).alias("avg_stars"),
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> bool:
        return self.months.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.months.read()

    @staticmethod
    def _newest(monthly_df: DataFrame) -> DataFrame:
        """Return the latest row per business and month, by ``n_reviews``, which only increases."""
        latest = F.max(F.struct("n_reviews", "n_late", "avg_stars")).alias("newest")
        keys = ("business_id", "review_month")
        return monthly_df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


class UserSessions(StreamJob):
    """Sessionizes each user's reviews, allowing an inactivity gap of at most ``gap_minutes``.

    Spark's session windows require a watermark, which would drop late reviews, and sort all of a
    user's rows in one task. Instead, each batch is sessionized independently, and the output table
    merges sessions that overlap or fall within the gap.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(folder)
        merge_fn = partial(merge_spans, gap_minutes=gap_minutes)
        self.spans = BatchTable(
            spark, f"{folder}/spans", SPANS_SCHEMA, merge_fn, _MAX_PARTS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return review_spans(stream_df)

    def store(self, batch_id: int, batch_df: DataFrame) -> bool:
        return self.spans.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return summarize_sessions(self.spans.read())


def _collect_n_smallest(column: str, n: int) -> Column:
    """Aggregate the ``n`` smallest values in ascending order, including duplicates.

    Unlike slicing ``collect_list``, this never buffers more than ``n`` values. PySpark 4.1 exposes
    it only as an internal function.
    """
    return InternalFunction.collect_top_k(F.col(column), n, reverse=True)
