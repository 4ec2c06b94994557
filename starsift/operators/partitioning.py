"""Partitioning strategies and partition skew metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least, require_one_of
from starsift.functions.placement import (
    PARTITION_RULES,
    is_valid_partition_key,
    get_partition_id,
)
from starsift.operators.ranking import running_total
from starsift.operators.reviews import reviews_per_business
from starsift.workspace import checkpoint

DEFAULT_STRATEGY = "default"
STRATEGIES = (DEFAULT_STRATEGY, *PARTITION_RULES)


def partition_default(df: DataFrame) -> DataFrame:
    """Add each row's current ``partition_id`` without repartitioning."""
    return df.withColumn("partition_id", F.spark_partition_id())


def partition_by_first_char(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition by the first character of ``key``."""
    return partition_by_rule(df, key, "first_char", num_partitions)


def partition_by_first_last(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition by the first and last characters of ``key``."""
    return partition_by_rule(df, key, "first_last", num_partitions)


def partition_by_rule(
    df: DataFrame, key: str, rule: str, num_partitions: int
) -> DataFrame:
    """Repartition by applying ``rule`` to ``key``, and add the resulting ``partition_id``.

    A null or empty key fails the job. All rows with the same key go to one task, so pre-aggregate
    skewed tables, as the busy business report does.
    """
    invalid_key_error = F.raise_error(
        f"cannot place a row whose {key} is null or empty"
    )
    target = F.coalesce(
        get_partition_id(F.col(key), rule, num_partitions), invalid_key_error
    )
    # ``repartition`` would rehash the id; ``repartitionById`` uses it directly.
    return df.withColumn("partition_id", target).repartitionById(
        num_partitions, "partition_id"
    )


def partition_count(df: DataFrame) -> int:
    """Return the number of Spark partitions, including empty ones."""
    return df.rdd.getNumPartitions()


def partition_sizes(df: DataFrame) -> DataFrame:
    """Return the actual row count of each Spark partition as ``n_items``, including empty ones."""
    weighted = partition_default(df).withColumn("n_items", F.lit(1))
    return sum_by_partition(weighted, range(partition_count(df)), "n_items")


def repartition_counts(counts: DataFrame, rule: str, num_partitions: int) -> DataFrame:
    """Repartition per-business counts by ``rule`` and record each row's actual ``partition_id``.

    All reviews of a business share a partition, so only one row per business is shuffled, with its
    ``n_reviews`` renamed to ``n_items``.
    """
    weighted = counts.filter(F.isnotnull("business_id")).withColumnRenamed(
        "n_reviews", "n_items"
    )
    return partition_default(
        partition_by_rule(weighted, "business_id", rule, num_partitions)
    )


def reviews_per_partition(
    reviews: DataFrame,
    num_partitions: int,
    rules: Sequence[str] = tuple(PARTITION_RULES),
) -> DataFrame:
    """Count reviews per partition under each rule, as ``(strategy, partition_id, n_items)``.

    Reviews with a null or empty business id are excluded; empty partitions are included.
    """
    counts = checkpoint(
        reviews_per_business(
            reviews.filter(is_valid_partition_key(F.col("business_id")))
        )
    )
    results = []
    for rule in rules:
        partitioned = repartition_counts(counts, rule, num_partitions)
        sizes = sum_by_partition(partitioned, range(num_partitions), "n_items")
        results.append(sizes.select(F.lit(rule).alias("strategy"), "*"))
    return reduce(DataFrame.union, results)


def sum_by_partition(df: DataFrame, partition_ids: range, *columns: str) -> DataFrame:
    """Sum ``columns`` per ``partition_id``, filling in zeros for empty partitions."""
    zeros = df.sparkSession.range(partition_ids.start, partition_ids.stop, 1, 1).select(
        F.col("id").cast("int").alias("partition_id"),
        *(F.lit(0).alias(name) for name in columns),
    )
    return (
        df.select("partition_id", *columns)
        .unionByName(zeros)
        .groupBy("partition_id")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )


def validate_strategy(strategy: str, num_partitions: int | None) -> None:
    """Reject an unknown strategy, or a partitioning rule without a positive partition count."""
    require_one_of(STRATEGIES, strategy=strategy)
    if strategy != DEFAULT_STRATEGY:
        require_at_least(1, num_partitions=num_partitions)


def partition_balance(reviews: DataFrame, partition_counts: Sequence[int]) -> DataFrame:
    """Compute skew metrics for each combination of partitioning rule and partition count.

    All layouts are evaluated from per-business counts, without repartitioning the reviews.
    """
    key = F.col("business_id")
    layouts = F.array(
        *(
            F.struct(
                F.lit(rule).alias("strategy"),
                F.lit(count).alias("n_partitions"),
                get_partition_id(key, rule, count).alias("partition_id"),
            )
            for rule in PARTITION_RULES
            for count in sorted(set(partition_counts))
        )
    )
    # A zero-count placeholder row keeps every layout in the result when there are no reviews.
    placeholder = reviews.sparkSession.range(0, 1, 1, 1).select(F.lit(None), F.lit(0))
    sizes = (
        reviews_per_business(reviews.filter(is_valid_partition_key(key)))
        .union(placeholder)
        .select("n_reviews", F.inline(layouts))
        .groupBy("strategy", "n_partitions", "partition_id")
        .agg(F.sum("n_reviews").alias("size"), F.max("n_reviews").alias("largest"))
    )
    size = F.col("size")
    n_partitions = F.col("n_partitions")
    n_empty = n_partitions - F.count("partition_id")
    return sizes.groupBy("strategy", "n_partitions").agg(
        n_empty.cast("int").alias("n_empty"),
        F.when(n_empty == 0, F.min(F.nullifzero(size))).otherwise(0).alias("min_rows"),
        F.max(size).alias("max_rows"),
        F.try_divide(F.max(size) * n_partitions, F.sum(size)).alias("skew"),
        F.max("largest").alias("largest_business"),
    )


def balanced_partition_plan(reviews: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each business to a single partition so that review counts are roughly balanced.

    Hot businesses each get a dedicated partition. The rest are sorted by descending review count
    and split into equal ranges of the cumulative count, so a shared partition exceeds its target
    size by less than the review count of its smallest business.
    """
    require_at_least(1, num_partitions=num_partitions)
    counts = checkpoint(reviews_per_business(reviews))
    count = F.col("n_reviews")
    order = [F.desc("n_reviews"), "business_id"]
    total = counts.agg(F.sum(count)).scalar()
    largest = (
        counts.orderBy(*order)
        .limit(num_partitions)
        .withColumn("total", total)
        .collect()
    )

    n_total = largest[0].total if largest else 0
    hot_ids, n_shared = [], n_total
    for business in largest:
        if business.n_reviews * (num_partitions - len(hot_ids)) <= n_shared:
            break
        hot_ids.append(business.business_id)
        n_shared -= business.n_reviews

    start = F.col("end") - count - (n_total - n_shared)
    shared = len(hot_ids) + _floor_divide(
        start * (num_partitions - len(hot_ids)), max(n_shared, 1)
    )
    dedicated = (
        F.array_position(F.lit(hot_ids).cast("array<string>"), F.col("business_id")) - 1
    )
    partition_id = F.when(start < 0, dedicated).otherwise(shared).cast("int")
    cumulative_counts = running_total(counts, order, count, "end")
    return cumulative_counts.select(
        "business_id", count, partition_id.alias("partition_id")
    )


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
