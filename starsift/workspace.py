"""Storage for intermediate data that tolerates executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Target text size per task. Counting or sorting its words takes about ten times as much memory.
TASK_TEXT_BYTES = 16 << 20


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="starsift-")
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/starsift/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def stage_table(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, for large data that several steps read in part."""
    spark = frame.sparkSession
    staging_path = new_folder(spark, "staged")
    frame.write.parquet(staging_path)
    return spark.read.schema(frame.schema).parquet(staging_path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if expensive per-row work would leave at least half idle.

    This happens with small or unsplittable files. Large inputs already have enough partitions and
    are returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


@contextmanager
def tasks_sized_by_text(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale scan and shuffle partition counts to the total size of ``rows.text``.

    Spark sizes tasks by compressed bytes and caps them at the session's partition count, so the
    number of words per task would otherwise grow with the corpus.
    """
    spark = rows.sparkSession
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = math.ceil(n_bytes / TASK_TEXT_BYTES)
    scan_setting = "spark.sql.files.minPartitionNum"
    shuffle_setting = "spark.sql.shuffle.partitions"
    current_counts = {
        scan_setting: spark.conf.get(scan_setting, None)
        or spark.sparkContext.defaultParallelism,
        shuffle_setting: spark.conf.get(shuffle_setting),
    }
    settings = {
        name: str(max(n_tasks, int(count))) for name, count in current_counts.items()
    }
    # Shuffled text compresses to about half; a higher target would let AQE coalesce the partitions.
    settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
        TASK_TEXT_BYTES // 2
    )
    with temporary_settings(spark, settings):
        yield


@contextmanager
def shared_scan(
    frame: DataFrame, columns: Sequence[Column | str] = ("*",)
) -> Iterator[DataFrame]:
    """Cache ``columns`` of ``frame`` for all actions in the block and unpersist on exit.

    Cached rows can spill to disk and keep their lineage, so lost partitions are recomputed.
    """
    cached_df = frame.select(*columns).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
