"""Prefix filtering for oversized buckets whose members overlap but are not near-duplicates.

A widely quoted passage puts many texts in one bucket, where all-pairs comparison is quadratic. With
shingles ordered rarest first, the overlap of two members is bounded by the number of shingles each
has from their first shared one onward. If that shingle is rare, the pair shares a small bucket of
the members that contain it. Otherwise they overlap only in common shingles, so a member with too
few of those can be pruned from the large bucket. Neither case loses a similar pair.

Most shingles in an oversized bucket belong to its core: the passage or source text that its members
share. Core shingles are treated as common up front, so only the others are exploded and counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.rows import let
from starsift.operators.ranking import top_k_per_group
from starsift.scratch import SavedTable, ScratchSpace

# A bucket with more members than this is oversized, and a shingle found in more members is common.
CROWD = 64
# Members sampled per bucket to estimate its core. A poor estimate affects run time, not recall.
_VOTERS = 5
# Tolerance that keeps floating-point error from making a bound too strict.
_SLACK = 1e-6


def split_oversized_buckets(
    scratch: ScratchSpace, members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets into smaller ones such that all their similar pairs still share a bucket.

    ``members`` has ``(bucket, node, crowd, is_hub)``, where ``crowd`` is the bucket size.
    ``shingle_sets`` has one row per ``node``, with the distinct hashes of its ``shingles``. The
    result adds the ``size`` of a member's set and its ``reach``: the size of the largest set that
    it needs to be compared with in that bucket.

    A bucket's most representative member becomes an extra hub, as most others are similar to it.
    """
    sized_sets = scratch.save(
        shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    )
    cores = _compute_core_shingles(scratch, members, sized_sets.rows)
    rare_buckets = scratch.save(
        _build_rare_shingle_buckets(
            _remove_core_shingles(scratch, members, sized_sets.rows, cores), cores
        )
    )
    rare_counts = rare_buckets.rows.groupBy("node").agg(
        F.sum("n_shingles").alias("n_rare")
    )
    node_stats = scratch.save(
        sized_sets.rows.select("node", "size")
        .join(rare_counts, "node", "left")
        .fillna(0)
    )
    scratch.drop(sized_sets, cores)

    large_buckets = members.join(node_stats.lookup, "node").withColumn(
        "reach", _reach("n_rare", threshold)
    )
    pruned_buckets = (
        large_buckets.join(
            _compute_max_size_bounds(scratch, large_buckets).lookup, ["bucket", "reach"]
        )
        .filter("size <= best_offer")
        .withColumn("is_hub", F.expr("is_hub OR node = typical"))
    )
    small_buckets = (
        rare_buckets.rows.join(node_stats.lookup, "node")
        .withColumns({"reach": _reach("n_rarer", threshold), "is_hub": F.lit(True)})
        .filter(
            (F.col("crowd") > 1)
            & (F.col("reach") >= threshold * F.col("size") - _SLACK)
        )
    )
    columns = [*members.columns, "size", "reach"]
    return pruned_buckets.select(columns).union(small_buckets.select(columns))


def _compute_core_shingles(
    scratch: ScratchSpace, members: DataFrame, shingle_sets: DataFrame
) -> SavedTable:
    """Compute each bucket's ``core``: the shingles found in a majority of its sampled members."""

    def filter_majority(shingles: Column) -> Column:
        return F.filter(
            shingles, lambda shingle, i: shingle == F.get(shingles, i + _VOTERS // 2)
        )

    sampled_members = top_k_per_group(
        members.select("bucket", "node"), ["bucket"], ["node"], _VOTERS
    )
    sorted_shingles = F.sort_array(F.flatten(F.collect_list("shingles")))
    return scratch.save(
        shingle_sets.join(scratch.save(sampled_members).lookup, "node")
        .groupBy("bucket")
        .agg(F.array_distinct(let(sorted_shingles, filter_majority)).alias("core"))
    )


def _remove_core_shingles(
    scratch: ScratchSpace,
    members: DataFrame,
    shingle_sets: DataFrame,
    cores: SavedTable,
) -> DataFrame:
    """Return each node's ``shingles``, excluding the core of its largest bucket."""
    largest_bucket = F.max_by("bucket", F.struct("crowd", "bucket")).alias("bucket")
    bucket_by_node = scratch.save(members.groupBy("node").agg(largest_bucket))
    return (
        shingle_sets.join(bucket_by_node.lookup, "node")
        .join(cores.lookup, "bucket")
        .select("node", F.array_except("shingles", "core").alias("shingles"))
    )


def _build_rare_shingle_buckets(
    shingle_sets: DataFrame, cores: SavedTable
) -> DataFrame:
    """Build one bucket per group of ``n_shingles`` rare shingles found in exactly the same nodes.

    ``n_rarer`` counts a member's shingles that sort before the group. ``CROWD + 1`` nodes suffice
    to identify a common shingle, so no task emits more than that per shingle. A shingle in any core
    is treated as common for all members, since ``shingle_sets`` omits some of its occurrences. It
    is flagged by a sentinel row with a null node, which sorts first.
    """
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    core_sentinels = cores.rows.selectExpr("NULL AS node", "explode(core) AS shingle")
    rarest_first = Window.partitionBy("node").orderBy("crowd", "bucket")
    return (
        top_k_per_group(
            postings.union(core_sentinels), ["shingle"], ["node"], CROWD + 1
        )
        .groupBy("shingle")
        .agg(
            F.sort_array(F.collect_list("node")).alias("holders"),
            F.count("*").alias("n_rows"),
        )
        .filter((F.size("holders") <= CROWD) & (F.size("holders") == F.col("n_rows")))
        .groupBy("holders")
        .count()
        .selectExpr("xxhash64(holders)", "explode(holders)", "size(holders)", "count")
        .toDF("bucket", "node", "crowd", "n_shingles")
        .withColumn(
            "n_rarer", F.sum("n_shingles").over(rarest_first) - F.col("n_shingles")
        )
    )


def _reach(n_unshared_col: str, threshold: float) -> Column:
    """Return the size of the largest set that could still meet the Jaccard threshold.

    Sets of sizes a and b need an overlap of at least ``threshold / (1 + threshold) * (a + b)``.
    """
    max_overlap = F.col("size") - F.col(n_unshared_col)
    return F.floor(max_overlap * (1 + 1 / threshold) + _SLACK) - F.col("size")


def _compute_max_size_bounds(scratch: ScratchSpace, members: DataFrame) -> SavedTable:
    """For each bucket and ``reach``, compute the maximum reach of members of at most that size.

    Aggregating first gives the windows one row per size, regardless of the number of members.
    """
    member_bounds = members.selectExpr(
        "bucket", "size", "reach", "(reach / size, node) AS typicality"
    )
    probe_rows = members.selectExpr("bucket", "reach", "NULL", "NULL")
    bucket_window = Window.partitionBy("bucket")
    return scratch.save(
        member_bounds.union(probe_rows)
        .groupBy("bucket", "size")
        .agg(F.max("reach").alias("offer"), F.max("typicality").alias("typicality"))
        .select(
            "bucket",
            F.col("size").alias("reach"),
            F.max("offer").over(bucket_window.orderBy("size")).alias("best_offer"),
            F.max("typicality").over(bucket_window)["node"].alias("typical"),
        )
    )
