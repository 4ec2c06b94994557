"""The bipartite user-business review graph, partitioned for iterative algorithms."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators import skew
from starsift.operators.reviews import filter_not_null
from starsift.workspace import stage_table

USER, BUSINESS = "user_id", "business_id"
OTHER_SIDE = {USER: BUSINESS, BUSINESS: USER}

# Truncate lineage at this iteration interval to bound both plan size and recovery time.
STEPS_PER_CHECKPOINT = 5

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_EDGES_PER_PARTITION = 500_000


def build_review_edges(reviews: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, business_id)`` pairs where neither id is null."""
    return filter_not_null(reviews, USER, BUSINESS).select(USER, BUSINESS).distinct()


def compute_degrees(
    edges: DataFrame, side: str, output_col: str = "n_links"
) -> DataFrame:
    """Return the degree of each node in the ``side`` column."""
    return edges.groupBy(side).agg(F.count("*").alias(output_col))


class BipartiteGraph:
    """Edges partitioned and cached once per side to avoid reshuffling them in each iteration.

    The edges of a high-degree node are salted across several partitions, and its value is
    replicated to each. The caches are rebuilt from a staged table if an executor is lost. Use the
    graph as a context manager, and checkpoint results before exiting it.
    """

    def __init__(self, edges: DataFrame):
        self.links = stage_table(edges)
        self._n_partitions = _choose_partition_count(self.links)
        self._busy = {
            side: skew.hot_keys(self.links, side, F.count("*"), skew.HOT_ROWS)
            for side in OTHER_SIDE
        }
        self._layouts = {side: self._lay_out(side).persist() for side in OTHER_SIDE}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for cached_edges in self._layouts.values():
            cached_edges.unpersist()

    def send(self, values: DataFrame, side: str) -> DataFrame:
        """Join ``values``, which has one row per node of ``side``, to those nodes' edges."""
        values = self._sharded(
            values, side, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        )
        join_keys = self._keys(side)
        copartitioned = values.repartition(self._n_partitions, *join_keys).hint("merge")
        return self._layouts[side].join(copartitioned, join_keys)

    def _lay_out(self, side: str) -> DataFrame:
        edges = self._sharded(
            self.links, side, lambda n: F.pmod(F.xxhash64(OTHER_SIDE[side]), n)
        )
        join_keys = self._keys(side)
        return edges.repartition(self._n_partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )

    def _sharded(
        self, df: DataFrame, side: str, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the salt column ``_shard`` as ``salt_fn(n_shards)`` if ``side`` has hot keys."""
        if not self._busy[side].n_rows:
            return df
        # Shards are hash-partitioned, so use several per partition to even out collisions.
        n_shards = F.least(4 * F.col("n_shards"), F.lit(4 * self._n_partitions))
        n_shards = F.when(F.isnull("n_shards"), 1).otherwise(n_shards)
        with_shard_counts = df.join(self._busy[side].lookup, side, "left")
        return with_shard_counts.withColumn("_shard", salt_fn(n_shards)).drop(
            "n_shards"
        )

    def _keys(self, side: str) -> list[str]:
        return [side, "_shard"] if self._busy[side].n_rows else [side]


def _choose_partition_count(edges: DataFrame) -> int:
    """Return the shuffle partition count, reduced for a small graph unless explicitly configured.

    Cached partitions are not coalesced at run time, and every iteration runs a task for each.
    """
    spark = edges.sparkSession
    limit = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    if spark.conf.get(_SHUFFLE_PARTITIONS, None):
        return limit
    return min(
        limit,
        max(
            spark.sparkContext.defaultParallelism, edges.count() // _EDGES_PER_PARTITION
        ),
    )
