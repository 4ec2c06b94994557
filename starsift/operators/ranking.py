"""Top-k lists, ranks and running totals that never sort a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.workspace import checkpoint

SortOrder = Sequence[Column | str]

# Up to this k, Spark by default limits each group to k rows before the shuffle.
_MAP_SIDE_TOP_K = 1000


def top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``.

    Each task emits only its local top ``k``, and the window ranks only the final ``k`` rows.
    """
    require_at_least(0, k=k)
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    A map-side limit keeps large groups cheap to shuffle. Large ``k`` uses :func:`rank_all` instead.
    """
    require_at_least(0, k=k)
    if k > _MAP_SIDE_TOP_K:
        ranked = rank_all(rows, order, groups)
    else:
        window = Window.partitionBy(*groups).orderBy(*order)
        ranked = rows.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def rank_all(
    rows: DataFrame,
    order: SortOrder,
    groups: Sequence[str] = (),
    rank_type: str = "bigint",
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group. ``order`` must break all ties.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned into
    sorted partitions of similar size. A row's rank is its position within its group in that
    partition, plus the group's row count in preceding partitions.
    """
    sorted_df = _range_partition_and_sort(rows, order, groups)
    if sorted_df.rdd.getNumPartitions() <= 1:
        rank = F.row_number().over(Window.partitionBy("_piece").orderBy("_row"))
    else:
        sorted_df = _with_partition_offsets(sorted_df, F.lit(1), groups)
        rank = F.col("_earlier") + F.col("_row") - F.col("_first_row") + 1
    return sorted_df.select(*rows.columns, rank.cast(rank_type).alias("rank"))


def running_total(
    rows: DataFrame,
    order: SortOrder,
    amount: Column,
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount`` per group, including the current row.

    Uses range partitioning and per-partition offsets, like :func:`rank_all`.
    """
    sorted_df = _range_partition_and_sort(rows, order, groups)
    total = F.sum(amount).over(Window.partitionBy("_piece").orderBy("_row"))
    if sorted_df.rdd.getNumPartitions() > 1:
        sorted_df = _with_partition_offsets(sorted_df, amount, groups)
        total += F.col("_earlier")
    return sorted_df.select(*rows.columns, total.alias(output_col))


def _range_partition_and_sort(
    rows: DataFrame, order: SortOrder, groups: Sequence[str]
) -> DataFrame:
    """Sort rows, adding a (partition, group) key ``_piece`` and a ``_row`` id sequential within it.

    The result is checkpointed because range boundaries are sampled and could change on
    recomputation. ``_piece`` is a struct so that joins on it are null-safe for group values.
    """
    partition_group_key = F.struct(F.spark_partition_id().alias("_slice"), *groups)
    helper_cols = {
        "_piece": partition_group_key,
        "_row": F.monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*groups, *order).withColumns(helper_cols))


def _with_partition_offsets(
    df: DataFrame, amount: Column, groups: Sequence[str]
) -> DataFrame:
    """Add the first row id (``_first_row``) and offset (``_earlier``) of each ``_piece``.

    The offset is the group's sum of ``amount`` in preceding partitions. Each group's window
    processes at most one row per partition.
    """
    preceding_window = (
        Window.partitionBy(*(F.col("_piece")[group] for group in groups))
        .orderBy("_piece._slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy("_piece")
        .agg(F.min("_row").alias("_first_row"), F.sum(amount).alias("_amount"))
        .withColumn("_earlier", F.zeroifnull(F.sum("_amount").over(preceding_window)))
    )
    return df.join(offsets, "_piece")
