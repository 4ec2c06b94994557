"""Hash-bucketed Parquet, with one file per bucket, for grouping by key without a shuffle."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.session import temporary_settings
from starsift.sources.files import Files

# Write one bucket per task. Spark still sorts by bucket unless a spare concurrent writer is allowed.
_ONE_BUCKET_PER_TASK = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def write_buckets(df: DataFrame, folder: str, key: str, n_buckets: int) -> None:
    """Write ``df``, already grouped by ``key``, with one bucket per shuffle partition."""
    spark = df.sparkSession
    settings = {**_ONE_BUCKET_PER_TASK, "spark.sql.shuffle.partitions": str(n_buckets)}
    writer = df.write.format("parquet").bucketBy(n_buckets, key)
    with _passing_table(spark) as table, temporary_settings(spark, settings):
        writer.saveAsTable(table, path=Files(spark).qualified(folder))


def read_buckets(
    spark: SparkSession, path_glob: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read :func:`write_buckets` output matching ``path_glob``, with one partition per bucket."""
    location = json.dumps(Files(spark).qualified(path_glob))
    with _passing_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION {location}"
        )
        return spark.table(table)


@contextmanager
def _passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark supports bucketing only through the catalog.

    The table is dropped on exit. It is external, so its data files are preserved.
    """
    table = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
