"""Distribution of reviews across partitions under each partitioning strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.placement import is_valid_partition_key
from starsift.operators import partitioning as operators
from starsift.operators.reviews import reviews_per_business
from starsift.plans import sql_terms as sql
from starsift.plans.defaults import NUM_PARTITIONS, PARTITION_COUNTS
from starsift.sources.tables import Tables


def _partition_assignment_sql(hash_expr: str) -> str:
    return f"""
        SELECT business_id, count(*) AS n_reviews, {hash_expr} % {NUM_PARTITIONS} AS partition_id
        FROM reviews WHERE business_id <> '' GROUP BY business_id"""


def _partition_sizes_sql(hash_expr: str) -> str:
    return f"""
        SELECT id::INTEGER AS partition_id, count(business_id) AS n_items
        FROM range({NUM_PARTITIONS}) ids(id)
        LEFT JOIN reviews ON business_id <> '' AND id = {hash_expr} % {NUM_PARTITIONS} GROUP BY id"""


def partition_default(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per input partition. Results depend on the file layout and cluster."""
    return operators.partition_sizes(Tables(spark, folder).reviews)


def partition_by_first_char(spark: SparkSession, folder: str) -> DataFrame:
    """Partition per-business review counts by the first character of the business ID."""
    return operators.partition_by_first_char(
        _count_reviews_per_business(spark, folder), "business_id", NUM_PARTITIONS
    )


PARTITION_BY_FIRST_CHAR_SQL = _partition_assignment_sql(sql.FIRST_CHAR)


def partition_by_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """Partition per-business review counts by the first and last characters of the business ID."""
    return operators.partition_by_first_last(
        _count_reviews_per_business(spark, folder), "business_id", NUM_PARTITIONS
    )


PARTITION_BY_FIRST_LAST_SQL = _partition_assignment_sql(sql.FIRST_LAST)


def reviews_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per partition for each partitioning strategy."""
    return operators.reviews_per_partition(
        Tables(spark, folder).reviews, NUM_PARTITIONS
    )


REVIEWS_PER_PARTITION_SQL = f"""
    SELECT 'first_char' AS strategy, * FROM ({_partition_sizes_sql(sql.FIRST_CHAR)})
    UNION ALL SELECT 'first_last', * FROM ({_partition_sizes_sql(sql.FIRST_LAST)})"""


def partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per partition for the ``first_char`` strategy."""
    reviews = Tables(spark, folder).reviews
    return operators.reviews_per_partition(
        reviews, NUM_PARTITIONS, ["first_char"]
    ).drop("strategy")


PARTITION_SIZES_SQL = _partition_sizes_sql(sql.FIRST_CHAR)


def partition_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and non-empty partitions for the ``first_char`` strategy."""
    return partition_sizes(spark, folder).agg(
        F.count("*").alias("n_partitions"),
        F.count_if(F.col("n_items") > 0).alias("n_used"),
    )


PARTITION_COUNT_SQL = f"""
    SELECT count(*) AS n_partitions, count(*) FILTER (n_items > 0) AS n_used
    FROM ({PARTITION_SIZES_SQL})"""


def partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew of both partitioning strategies at several partition counts."""
    return operators.partition_balance(Tables(spark, folder).reviews, PARTITION_COUNTS)


PARTITION_BALANCE_SQL = f"""
    WITH codes AS (
        SELECT business_id, unnest(['first_char', 'first_last']) AS strategy,
               unnest([{sql.FIRST_CHAR}, {sql.FIRST_LAST}]) AS code
        FROM reviews WHERE business_id <> ''),
    layouts AS (
        SELECT strategy, unnest({list(PARTITION_COUNTS)}) AS n_partitions
        FROM (VALUES ('first_char'), ('first_last')) rules(strategy)),
    sizes AS (
        SELECT strategy, n_partitions, count(code) AS size
        FROM (SELECT *, unnest(range(n_partitions)) AS id FROM layouts)
        NATURAL LEFT JOIN (SELECT *, code % n_partitions AS id FROM codes NATURAL JOIN layouts)
        GROUP BY strategy, n_partitions, id)
    SELECT strategy, n_partitions, count(*) FILTER (size = 0)::INTEGER AS n_empty,
           min(size) AS min_rows, max(size) AS max_rows,
           max(size) * n_partitions / nullif(sum(size), 0) AS skew,
           (SELECT coalesce(max(n_reviews), 0) FROM ({PARTITION_BY_FIRST_CHAR_SQL}))
               AS largest_business
    FROM sizes GROUP BY strategy, n_partitions"""


def balanced_partition_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each business to a partition so that review counts are roughly balanced."""
    return operators.balanced_partition_plan(
        Tables(spark, folder).reviews, NUM_PARTITIONS
    )


def _count_reviews_per_business(spark: SparkSession, folder: str) -> DataFrame:
    valid_reviews = Tables(spark, folder).reviews.filter(
        is_valid_partition_key(F.col("business_id"))
    )
    return reviews_per_business(valid_reviews)
