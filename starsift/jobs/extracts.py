"""Write review extracts: yearly exports, samples, user sketches and business-partitioned tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.placement import get_partition_id
from starsift.operators.partitioning import sum_by_partition
from starsift.operators.reviews import filter_year, project_fields, sample_reviews
from starsift.operators.sketches import build_yearly_user_sketches
from starsift.sources.exports import write_json_lines
from starsift.sources.files import safe_overwrite_writer
from starsift.sources.tables import REVIEWS_SCHEMA

REPORT_FIELDS = ("user_id", "business_id", "stars", "date", "text")
INVALID_KEY_PARTITION = -1


def export_year(
    reviews: DataFrame, folder: str, year: int, fields: Sequence[str] = REPORT_FIELDS
) -> DataFrame:
    """Overwrite ``folder`` with one year's reviews as JSON Lines and read them back."""
    return write_json_lines(project_fields(filter_year(reviews, year), fields), folder)


def export_sample(
    reviews: DataFrame, folder: str, fraction: float, seed: int
) -> DataFrame:
    """Overwrite ``folder`` with a reproducible sample as JSON Lines and read it back."""
    sample = sample_reviews(reviews, fraction, seed)
    return write_json_lines(
        project_fields(sample, ("review_id", *REPORT_FIELDS)), folder
    )


def store_user_summaries(reviews: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with one compact user sketch per year and read the sketches back."""
    sketches = build_yearly_user_sketches(reviews)
    safe_overwrite_writer(sketches, folder).parquet(folder)
    return reviews.sparkSession.read.schema(sketches.schema).parquet(folder)


@dataclass(frozen=True)
class PartitionedReviews:
    """A review table partitioned on disk so that a business lookup scans a single partition.

    Reviews with a null or empty business ID are stored in partition -1.
    """

    spark: SparkSession
    folder: str
    num_partitions: int
    rule: str = "first_last"

    def write(self, reviews: DataFrame) -> None:
        """Overwrite the entire table.

        There is no shuffle: each task writes its own files to each partition, so hot keys cause
        no task skew. Sorting within each task lets readers skip other businesses' Parquet pages.
        """
        with_partition_id = reviews.withColumn(
            "partition_id", self._partition(F.col("business_id"))
        )
        sorted_reviews = with_partition_id.sortWithinPartitions(
            "partition_id", "business_id"
        )
        safe_overwrite_writer(sorted_reviews, self.folder).parquet(
            self.folder, partitionBy="partition_id"
        )

    def read(self) -> DataFrame:
        """Read all stored reviews with their ``partition_id``."""
        return self.spark.read.schema(f"{REVIEWS_SCHEMA}, partition_id int").parquet(
            self.folder
        )

    def read_business(self, business_id: str) -> DataFrame:
        """Read one business's reviews, pruning all other partitions."""
        partition_filter = F.col("partition_id") == self._partition(F.lit(business_id))
        return self.read().filter(
            partition_filter & (F.col("business_id") == business_id)
        )

    def describe(self) -> DataFrame:
        """Count the reviews, distinct businesses and text characters in each partition."""
        grouped = self.read().groupBy("partition_id")
        counts = grouped.agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("business_id").alias("n_businesses"),
            F.sum(F.length("text")).alias("n_chars"),
        )
        return sum_by_partition(
            counts,
            range(INVALID_KEY_PARTITION, self.num_partitions),
            *counts.columns[1:],
        )

    def _partition(self, business_id: Column) -> Column:
        partition_id = get_partition_id(business_id, self.rule, self.num_partitions)
        return F.coalesce(partition_id, F.lit(INVALID_KEY_PARTITION))
