"""Persisted tables maintained by incremental batch upserts.

Writes are atomic and idempotent: each batch has an ID, and IDs that were already committed are
skipped, so it is safe to replay all batches after an interruption.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.reviews import star_totals, with_avg_stars
from starsift.operators.versions import latest_reviews, upsert_listings
from starsift.sources.batch_table import BatchTable
from starsift.sources.exports import BUSINESS_FIELDS, QUARANTINE_SCHEMA, sifted_lines
from starsift.sources.tables import BUSINESSES_SCHEMA, REVIEWS_SCHEMA
from starsift.workspace import checkpoint


def split_by_arrival_date(
    reviews: DataFrame, cutoffs: Sequence[date]
) -> dict[int, DataFrame]:
    """Split a backlog of reviews by ``received_at`` into batches numbered from 1.

    Each cutoff date starts a new batch. The filters are pushed down to the Parquet scan.
    """
    batches, remaining = {}, reviews
    for batch_id, cutoff in enumerate(sorted(cutoffs), start=1):
        is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
        batches[batch_id], remaining = remaining.filter(
            is_before_cutoff
        ), reviews.filter(~is_before_cutoff)
    return {**batches, len(batches) + 1: remaining}


class BusinessTotals:
    """Star totals per business, updated incrementally without rereading earlier reviews."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "business_id string, stars_sum double, n_reviews bigint, last_batch int"
        )
        self.table = BatchTable(spark, folder, schema, self._add_up)

    def merge(self, batch_id: int, reviews: DataFrame) -> bool:
        """Upsert business totals from a batch. Return False if it was already committed."""
        totals = star_totals(reviews).withColumn(
            "last_batch", F.lit(batch_id).cast("int")
        )
        return self.table.apply(batch_id, totals)

    def read(self) -> DataFrame:
        """Return each business's totals, mean rating and highest contributing batch ID."""
        totals = with_avg_stars(self.table.read())
        return totals.select(
            "business_id", "stars_sum", "n_reviews", "avg_stars", "last_batch"
        )

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("business_id").agg(
            F.sum("stars_sum").alias("stars_sum"),
            F.sum("n_reviews").alias("n_reviews"),
            F.max("last_batch").alias("last_batch"),
        )


class LatestReviews:
    """A table of the latest version of each review, regardless of batch arrival order.

    The table is as large as the review dataset, so it is compacted only once every ``max_parts``
    batches; between compactions, each batch writes only its own deduplicated rows. Rows are
    bucketed by ``review_id``, so reading the table requires no shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, max_parts: int = 8):
        self.table = BatchTable(
            spark, folder, REVIEWS_SCHEMA, latest_reviews, max_parts, key="review_id"
        )

    def upsert(self, batch_id: int, reviews: DataFrame) -> bool:
        """Upsert a batch, keeping the latest versions. Return False if it was already committed."""
        return self.table.apply(batch_id, reviews)

    def read(self) -> DataFrame:
        """Return the latest record for each ``review_id``."""
        return self.table.read()


class BusinessDirectory:
    """A directory with one row per business, plus a quarantine table for invalid export lines."""

    def __init__(
        self, spark: SparkSession, folder: str, initial: DataFrame | None = None
    ):
        """``initial`` seeds the directory with listings; it is ignored after the first merge."""
        self.table = BatchTable(spark, f"{folder}/directory", BUSINESSES_SCHEMA)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._initial = initial

    def merge(self, batch_id: int, export_lines: DataFrame) -> DataFrame:
        """Merge a newer raw export and return every business with its ``outcome``.

        If the batch was already committed, its lines are not read and every outcome is ``kept``.
        """
        if batch_id in self.table.batch_ids():
            return self.read().withColumn("outcome", F.lit("kept"))
        with sifted_lines(export_lines, BUSINESS_FIELDS) as (
            valid_records,
            invalid_lines,
        ):
            self.quarantine.apply(batch_id, invalid_lines)
            merged = checkpoint(upsert_listings(self.read(), valid_records))
        self.table.replace(batch_id, merged.drop("outcome"))
        return merged

    def read(self) -> DataFrame:
        """Return the directory as of the last committed merge."""
        use_initial = self._initial is not None and not self.table.batch_ids()
        return self._initial if use_initial else self.table.read()
