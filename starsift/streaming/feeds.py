"""Streaming file sources that read each new file under a path once, oldest first.

``batch_bytes`` limits the micro-batch size, though a batch always includes at least one file. If
it is unset, a batch includes all pending files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starsift.sources.files import Files
from starsift.sources.lines import LINES_SCHEMA, is_line_table
from starsift.sources.tables import REVIEWS_SCHEMA

# By default, Spark skips late files whose timestamp is a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def read_review_stream(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet review files under ``path`` as a stream."""
    return (
        _build_stream_reader(spark, batch_bytes)
        .schema(REVIEWS_SCHEMA)
        .parquet(_to_stream_path(spark, path))
    )


def read_line_stream(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream ``(line_id, line)`` rows from a line table or text files (null ``line_id``)."""
    reader = _build_stream_reader(spark, batch_bytes)
    if is_line_table(path):
        return reader.schema(LINES_SCHEMA).parquet(_to_stream_path(spark, path))
    return reader.text(_to_stream_path(spark, path)).select(
        F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line")
    )


def _build_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as file streams accept only directories and globs."""
    parent, separator, filename = path.rpartition("/")
    return f"{parent}{separator}{{{filename}}}" if Files(spark).is_file(path) else path
