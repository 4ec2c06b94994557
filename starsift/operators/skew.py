"""Utilities for detecting hot keys and joining skewed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.scratch import SavedTable, ScratchSpace

# A key above these row or text size thresholds is worth splitting across tasks.
HOT_ROWS = 10_000
HOT_BYTES = 16 << 20
# Approximate rows per block on each side of a salted many-to-many join.
BLOCK_ROWS = 500


def hot_keys(rows: DataFrame, key: str, load: Column, threshold: int) -> SavedTable:
    """Return each ``key`` whose aggregate ``load`` exceeds ``threshold``, with its ``n_shards``."""
    shards = rows.groupBy(key).agg(F.ceil(load / threshold).alias("n_shards"))
    return ScratchSpace(rows.sparkSession, "hot-keys").save(
        shards.filter(F.col("n_shards") > 1)
    )


def join_in_blocks(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a many-to-many key, where a small input can produce a large output.

    AQE detects skew by input size and would leave such a key to one task. Instead, hot keys are
    salted into blocks on each side, and the block pairs are distributed across all partitions.
    """
    sides = {"_left": left, "_right": right}
    hot = {
        name: hot_keys(df, key, F.count("*"), BLOCK_ROWS) for name, df in sides.items()
    }
    hot = {name: keys for name, keys in hot.items() if keys.n_rows}
    if not hot:
        return left.join(right, key)
    n_blocks = F.coalesce("n_shards", F.lit(1))
    join_keys = [key, *hot]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for side, df in sides.items():
        salt = F.pmod(F.xxhash64(*df.columns), n_blocks)
        for name, keys in hot.items():
            block = (
                salt if name == side else F.explode(F.sequence(F.lit(0), n_blocks - 1))
            )
            df = (
                df.join(keys.lookup, key, "left")
                .withColumn(name, block)
                .drop("n_shards")
            )
        sides[side] = df.repartition(n_partitions, *join_keys)
    return sides["_left"].join(sides["_right"], join_keys).drop(*hot)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a ``lookup`` aggregated on that key.

    AQE broadcasts the lookup if its runtime size is small, and otherwise splits skewed partitions
    across tasks. Splitting requires both sides to come directly from a shuffle, but an aggregate
    on the join key would have its output partitioning reused instead. Deriving an equal key hides
    that partitioning from the planner, and costs nothing if a side is broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    return rows.join(
        lookup.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )
