"""Businesses above a review count threshold, with the partition distribution of the reviews."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.partitioning import (
    DEFAULT_STRATEGY,
    sum_by_partition,
    validate_strategy,
    partition_count,
    partition_default,
    repartition_counts,
)
from starsift.operators.reviews import filter_not_null
from starsift.workspace import checkpoint


class BusyBusinesses(NamedTuple):
    """Three DataFrames computed in a single pass over the reviews.

    ``sizes`` holds ``n_items`` per ``partition_id``, including empty partitions. ``businesses``
    holds ``n_reviews`` for each ``business_id`` above the threshold. ``skipped`` holds
    ``n_reviews`` for reviews with a null business ID, if there are any.
    """

    sizes: DataFrame
    businesses: DataFrame
    skipped: DataFrame

    def as_sections(self) -> DataFrame:
        """Return ``(section, item, amount)`` rows.

        Section ``n_items`` has one row per partition and ``result`` has one row per business.
        """
        sizes = self.sizes.select(
            F.lit("n_items"), F.col("partition_id").cast("string"), "n_items"
        )
        businesses = self.businesses.select(F.lit("result"), "business_id", "n_reviews")
        return sizes.union(businesses).toDF("section", "item", "amount")


def busy_business_report(
    reviews: DataFrame,
    threshold: int,
    strategy: str = DEFAULT_STRATEGY,
    num_partitions: int | None = None,
) -> BusyBusinesses:
    """Find businesses with more than ``threshold`` reviews and count the reviews per partition.

    The ``default`` strategy keeps the input partitioning and ignores ``num_partitions``. Other
    strategies repartition before measuring partition sizes. All reviews of a business map to the
    same partition, so they are pre-aggregated into one row before the shuffle, which prevents a
    heavily reviewed business from causing task skew.
    """
    validate_strategy(strategy, num_partitions)
    keys = reviews.select("business_id")
    n_reviews = F.count("*").alias("n_reviews")
    if strategy != DEFAULT_STRATEGY:
        business_counts = checkpoint(keys.groupBy("business_id").agg(n_reviews))
        partitioned_counts = repartition_counts(
            business_counts, strategy, num_partitions
        )
        return build_report_from_counts(
            business_counts, partitioned_counts, threshold, num_partitions
        )
    counts = checkpoint(
        partition_default(keys)
        .groupingSets(
            [["partition_id"], ["business_id"]], "partition_id", "business_id"
        )
        .agg(n_reviews, F.count("business_id").alias("n_items"))
    )
    business_counts = counts.filter(F.isnull("partition_id"))
    partitioned_counts = filter_not_null(counts, "partition_id")
    return build_report_from_counts(
        business_counts, partitioned_counts, threshold, partition_count(keys)
    )


def build_report_from_counts(
    business_counts: DataFrame,
    partitioned_counts: DataFrame,
    threshold: int,
    num_partitions: int,
) -> BusyBusinesses:
    """Build the report from ``n_reviews`` per business and ``n_items`` per ``partition_id``."""
    above_threshold = filter_not_null(business_counts, "business_id").filter(
        F.col("n_reviews") > threshold
    )
    return BusyBusinesses(
        sizes=checkpoint(
            sum_by_partition(partitioned_counts, range(num_partitions), "n_items")
        ),
        businesses=above_threshold.select("business_id", "n_reviews"),
        skipped=business_counts.filter(F.isnull("business_id")).select("n_reviews"),
    )
