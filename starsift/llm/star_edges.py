"""Cluster similar items from banded MinHash signatures (LSH) using DataFrame operations.

Items that match on a band share a bucket. Instead of comparing all pairs in a bucket, each member
is compared with one hub, so a group of duplicates costs one comparison per duplicate. A bucket is
resolved once all its members are in one connected component. Only unresolved buckets get more hubs,
which are compared only with other components. Oversized buckets are first pruned of members that
cannot match within them. The components equal those of an all-pairs comparison in every bucket.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.crowds import CROWD, split_oversized_buckets
from starsift.llm.union_find import merge_components, with_root
from starsift.scratch import SavedTable, ScratchSpace

# The first hub may be an outlier in its cluster, so sample this many more from all members.
_SECOND_ROUND_HUBS = 8
# Later hubs come from outside the largest component; their number grows each round, up to a cap.
_HUB_GROWTH_FACTOR = 16
_MAX_HUBS = 4096
_SAMPLE_RESOLUTION = 1 << 40


@dataclass(frozen=True)
class SimilarityCheck:
    """Data and callbacks for checking whether two nodes meet a Jaccard ``similarity`` threshold.

    ``sketches`` holds ``(node, sketch)`` for all members. ``plausible`` is a cheap prefilter on
    ``sketch`` and ``hub_sketch`` that rejects dissimilar pairs before the exact comparison.

    ``confirm`` takes distinct ``(hub, node, crowd)`` candidates, where ``crowd`` is the size of the
    pair's largest shared bucket, and returns ``(hub, node)`` for those that meet the threshold.

    ``shingle_sets`` takes distinct nodes and returns each with its distinct hashed ``shingles``.
    """

    similarity: float
    sketches: SavedTable
    plausible: Column
    confirm: Callable[[SavedTable], DataFrame]
    shingle_sets: Callable[[SavedTable], DataFrame]


def compute_num_bands(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the band count that caps the false negative rate at ``similarity`` to ``miss_rate``."""
    if not (0 < similarity < 1 and 0 < miss_rate < 1):
        raise ValueError("similarity and miss_rate must be above 0 and below 1")
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows_per_band)))


def find_candidate_buckets(scratch: ScratchSpace, signatures: DataFrame) -> SavedTable:
    """Hash ``(node, bands)`` rows into buckets and return the members of non-singleton buckets."""
    entries = signatures.select("node", F.posexplode("bands")).select(
        F.xxhash64("pos", "col").alias("bucket"), "node"
    )
    buckets = scratch.save(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("crowd"), F.min("node").alias("hub"))
        .filter("crowd > 1")
    )
    members = scratch.save(
        entries.join(buckets.lookup, "bucket").selectExpr(
            "bucket", "node", "crowd", "node = hub AS is_hub"
        )
        # Let every pair pass the size filter until shingle set sizes are known.
        .withColumns({"size": F.lit(0), "reach": F.lit(0)})
    )
    scratch.drop(buckets)
    return members


def cluster_with_star_edges(
    scratch: ScratchSpace, members: SavedTable, check: SimilarityCheck
) -> SavedTable:
    """Compute connected components of similar nodes and return ``(node, root)`` for non-roots."""
    roots = scratch.save(members.rows.selectExpr("node", "node AS root").limit(0))
    for iteration in itertools.count(1):
        if not members.n_rows:
            break
        with_sketches = with_root(members.rows, roots).join(
            check.sketches.light_lookup, "node"
        )
        pairs = scratch.save(_generate_candidate_pairs(with_sketches, check.plausible))
        if pairs.n_rows:
            roots = merge_components(scratch, roots, check.confirm(pairs))
        prev_members = members
        members = _resample_hubs(scratch, members.rows, roots, iteration)
        scratch.drop(pairs, prev_members)
        if iteration == 1 and members.totals["n_crowded"]:
            members = _rebucket_oversized(scratch, members.rows, check)
    return roots


def _generate_candidate_pairs(members: DataFrame, prefilter: Column) -> DataFrame:
    hub_exprs = (
        f"{name} AS hub_{name}" for name in ("root", "size", "reach", "sketch")
    )
    hubs = members.filter("is_hub").selectExpr("bucket", "node AS hub", *hub_exprs)
    return (
        members.join(hubs, "bucket")
        .filter("root != hub_root AND (NOT is_hub OR hub < node)")
        .filter(F.expr("size <= hub_reach AND hub_size <= reach") & prefilter)
        .groupBy("hub", "node")
        .agg(F.max("crowd").alias("crowd"))
    )


def _resample_hubs(
    scratch: ScratchSpace, members: DataFrame, roots: SavedTable, iteration: int
) -> SavedTable:
    """Drop the current hubs and resolved buckets, then sample hubs for the remaining buckets."""
    non_hubs = members.filter("NOT is_hub AND crowd > 2").select(
        "bucket", "node", "size", "reach"
    )
    remaining = with_root(non_hubs, roots)
    unresolved_buckets = scratch.save(
        remaining.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("crowd"),
            F.max_by("root", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    # Sample by node, independently of the bucket, so that bands produce the same candidate pairs.
    sample_value = (
        F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(_SAMPLE_RESOLUTION))
        / _SAMPLE_RESOLUTION
    )
    bucket_size = F.col("crowd")
    n_outside_largest = F.col("outsiders")
    is_sampled = sample_value * n_outside_largest < min(
        _HUB_GROWTH_FACTOR**iteration, _MAX_HUBS
    )
    is_hub = is_sampled & (F.col("root") != F.col("largest"))
    if iteration == 1:
        is_hub = F.when(
            n_outside_largest > _SECOND_ROUND_HUBS,
            sample_value * bucket_size < _SECOND_ROUND_HUBS,
        ).otherwise(is_hub)
    return scratch.save(
        remaining.join(unresolved_buckets.lookup, "bucket").select(
            "bucket", "node", "crowd", is_hub.alias("is_hub"), "size", "reach"
        ),
        n_crowded=F.count_if(bucket_size > CROWD),
    )


def _rebucket_oversized(
    scratch: ScratchSpace, members: DataFrame, check: SimilarityCheck
) -> SavedTable:
    is_oversized = F.col("crowd") > CROWD
    oversized = members.filter(is_oversized).select("bucket", "node", "crowd", "is_hub")
    shingle_sets = check.shingle_sets(scratch.save(oversized.select("node").distinct()))
    rebucketed = split_oversized_buckets(
        scratch, oversized, shingle_sets, check.similarity
    )
    return scratch.save(members.filter(~is_oversized).union(rebucketed))
