"""Distributed union-find in DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import join_skewed
from starsift.scratch import SavedTable, ScratchSpace


def find_roots(scratch: ScratchSpace, edges: DataFrame) -> SavedTable:
    """Find connected components and return ``(node, root)`` for every non-root node.

    The root is the smallest node in its component. ``edges`` has two node columns; direction,
    self-loops and duplicates are ignored.

    Each edge starts as a pointer from its larger to its smaller endpoint. In each iteration, a
    node takes its smallest target as its parent, advances to its grandparent (path halving), and
    points its other targets there as well (union). Depth halves with each iteration, and no
    iteration collects a node's full adjacency list.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    pointers = scratch.save(edges.select(*endpoints).filter("node != root").distinct())
    while pointers.n_rows:
        updated = scratch.save(_step(pointers.compact), n_moved=F.count_if("moved"))
        scratch.drop(pointers)
        pointers = updated
        if not pointers.totals["n_moved"]:
            break
    return pointers.only("node", "root")


def merge_components(
    scratch: ScratchSpace, roots: SavedTable, edges: DataFrame
) -> SavedTable:
    """Update ``roots`` from :func:`find_roots` with new ``edges``, dropping the superseded table.

    Only the roots affected by the edges are recomputed; their members are remapped in one join.
    """
    if not roots.n_rows:
        return find_roots(scratch, edges)
    source_resolved = with_root(edges.toDF("node", "other"), roots).select(
        "other", "root"
    )
    root_edges = with_root(source_resolved.toDF("node", "other"), roots).select(
        "other", "root"
    )
    root_updates = find_roots(scratch, root_edges)
    if not root_updates.n_rows:
        return roots
    remapped = with_root(roots.rows.toDF("member", "node"), root_updates).select(
        "member", "root"
    )
    merged = scratch.save(root_updates.rows.union(remapped))
    scratch.drop(roots, root_updates)
    return merged


def with_root(nodes: DataFrame, roots: SavedTable) -> DataFrame:
    """Add the ``root`` of each ``node``, defaulting to the node itself."""
    return nodes.join(roots.lookup, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _step(pointers: DataFrame) -> DataFrame:
    parents = pointers.groupBy("node").agg(F.min("root").alias("parent"))
    ancestors = join_skewed(
        parents, parents.toDF("parent", "grandparent"), "parent", "left"
    )
    target = F.coalesce("grandparent", "parent")
    source = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        pointers.join(ancestors, "node")
        .select(source, target, F.col("root") != target)
        .toDF("node", "root", "moved")
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
