"""Readers for line-oriented inputs: text files, or Parquet tables with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import strip_end
from starsift.operators.ranking import rank_all
from starsift.scratch import ScratchSpace
from starsift.sources.files import Files

LINES_SCHEMA = "line_id bigint, line string"
ORIGIN = "origin"

# A line ID packs the split index into the high bits and the task's row index into the low bits.
_MAX_SPLITS = 1 << 32
_MAX_ROWS_PER_TASK = 1 << 31


def is_line_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table of lines rather than text."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``(line_id, line)`` rows, including blank lines.

    ``line_id`` is unique and monotonically increasing, but not consecutive, in order of file path
    and position. Text inputs also get an ``origin`` column with the file path and split offset.
    """
    if is_line_table(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    lines_df = spark.read.text(path).select(
        "value",
        "_metadata.*",
        (F.monotonically_increasing_id() % _MAX_ROWS_PER_TASK).alias("in_task"),
    )
    if Files(spark).is_file(path):
        lines_df = lines_df.withColumn("rank", F.lit(1))
        n_files = 1
    else:
        paths_df = (
            spark.read.format("binaryFile").load(path).select("_metadata.file_path")
        )
        ranked_files = ScratchSpace(spark, "files").save(
            rank_all(paths_df, ["file_path"])
        )
        lines_df = lines_df.join(ranked_files.lookup, "file_path")
        n_files = max(ranked_files.n_rows, 1)
    # Give each file an equal range of split indices and map its splits into it by byte offset.
    splits_per_file = _MAX_SPLITS // n_files
    block_start = F.col("file_block_start")
    split_index = (F.col("rank") - 1) * splits_per_file + F.floor(
        block_start / F.col("file_size") * splits_per_file
    )
    return lines_df.select(
        (split_index * _MAX_ROWS_PER_TASK + F.col("in_task") + 1).alias("line_id"),
        F.col("value").alias("line"),
        F.concat("file_path", F.lit(" from byte "), block_start).alias(ORIGIN),
    )


def stopword_entries(lines_df: DataFrame) -> DataFrame:
    """Return one right-trimmed ``word`` per line, preserving case and leading whitespace."""
    return lines_df.select(strip_end("line").alias("word"))


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read and deduplicate a stopword list with one entry per line."""
    return stopword_entries(read_lines(spark, path)).distinct()
