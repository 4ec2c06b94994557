"""PageRank, k-core and connected components on the bipartite user-business graph.

A user and a business are different nodes even if their ids are equal.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.operators.links import (
    BUSINESS,
    OTHER_SIDE,
    STEPS_PER_CHECKPOINT,
    USER,
    BipartiteGraph,
    compute_degrees,
    build_review_edges,
)
from starsift.operators.skew import join_skewed
from starsift.scratch import SavedTable, ScratchSpace
from starsift.workspace import checkpoint, stage_table

_STEPS_PER_FOLD = 8


def business_pagerank(
    reviews: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each business, normalized so user and business scores sum to 1.

    Business scores depend only on the previous iteration's user scores, and vice versa. Each
    iteration therefore computes only the side that the final result needs, halving the work.
    """
    require_at_least(1, iterations=iterations)
    with BipartiteGraph(build_review_edges(reviews)) as graph:
        side = USER if iterations % 2 else BUSINESS
        # Scores stay scaled by the node count and are normalized at the end.
        nodes = compute_degrees(graph.links, side).withColumn("score", F.lit(1.0))
        for remaining in reversed(range(iterations)):
            contributions = nodes.select(
                side, (F.col("score") / F.col("n_links")).alias("share")
            )
            messages = graph.send(contributions, side)
            side = OTHER_SIDE[side]
            nodes = messages.groupBy(side).agg(
                F.count("*").alias("n_links"),
                (1 - damping + damping * F.sum("share")).alias("score"),
            )
            if remaining % STEPS_PER_CHECKPOINT == 0:
                nodes = checkpoint(nodes)
    n_nodes = graph.links.agg(
        F.count_distinct(USER) + F.count_distinct(BUSINESS)
    ).scalar()
    return nodes.select(
        BUSINESS,
        F.col("n_links").alias("n_users"),
        (F.col("score") / n_nodes).alias("score"),
    )


def k_core(reviews: DataFrame, k: int) -> DataFrame:
    """Return the nodes of the k-core, the largest subgraph where every degree is at least ``k``.

    Nodes with degree below ``k`` are removed iteratively. Each iteration writes updated degrees
    only for the neighbours of the nodes just removed. These updates are compacted periodically,
    and the edges of removed nodes are pruned at the same time.
    """
    require_at_least(1, k=k)
    degree = F.col("n_links")
    user, business = (F.concat(F.lit(side[0]), side) for side in (USER, BUSINESS))
    with ScratchSpace(reviews.sparkSession, "core") as scratch:
        edges = scratch.save(
            _symmetrize_edges(reviews.select(user, business).toDF("one", "other"))
        )
        while True:
            counts = [scratch.save(compute_degrees(edges.compact, "node"))]
            dropped = scratch.save(counts[0].compact.filter(degree < k))
            while dropped.n_rows and len(counts) <= _STEPS_PER_FOLD:
                updates, dropped = _peel(scratch, edges, counts, dropped, k)
                counts.append(updates)
            active = scratch.save(_latest_counts(counts).filter(degree >= k))
            if not dropped.n_rows:
                break
            pruned = edges.compact.join(active.lookup, "node", "semi")
            pruned = pruned.join(
                active.lookup.selectExpr("node AS neighbour"), "neighbour", "semi"
            )
            previous_edges, edges = edges, scratch.save(pruned)
            scratch.drop(previous_edges, active, *counts)
        return scratch.keep(active).rows.select(
            F.when(F.col("node").startswith(USER[0]), "user")
            .otherwise("business")
            .alias("node_type"),
            F.substr("node", F.lit(2)).alias("node_id"),
            degree,
        )


def _peel(
    scratch: ScratchSpace,
    edges: SavedTable,
    counts: list[SavedTable],
    dropped: SavedTable,
    k: int,
) -> tuple[SavedTable, SavedTable]:
    """Return updated degrees for active neighbours of ``dropped``, and the nodes to drop next."""
    degree = F.col("n_links")
    decrements = scratch.save(
        edges.compact.join(dropped.lookup, "node", "semi")
        .groupBy(F.col("neighbour").alias("node"))
        .count()
    )
    updates = scratch.save(
        _latest_counts(counts, decrements)
        .filter(degree >= k)
        .select("node", (degree - F.col("count")).alias("n_links")),
        n_dropped=F.count_if(degree < k),
    )
    below_k = updates.rows.filter(degree < k)
    return updates, replace(updates, rows=below_k, n_rows=updates.totals["n_dropped"])


def _latest_counts(
    counts: list[SavedTable], subset: SavedTable | None = None
) -> DataFrame:
    """Return each node's latest degree: its minimum across ``counts``, as degrees only decrease."""
    versions = reduce(DataFrame.union, (table.rows for table in counts))
    columns = ["node"]
    if subset:
        versions = versions.join(subset.lookup, "node")
        columns = subset.rows.columns
    return versions.groupBy(*columns).agg(F.min("n_links").alias("n_links"))


def connected_components(reviews: DataFrame) -> DataFrame:
    """Return each node with its ``component`` and that component's user and business counts.

    A component is identified by its smallest business id. Each user is first contracted into one
    of their businesses, which leaves a smaller, business-only graph.
    """
    review_edges = stage_table(build_review_edges(reviews))
    user_labels = checkpoint(
        review_edges.groupBy(USER).agg(F.min(BUSINESS).alias("node"))
    )
    business_edges = review_edges.join(user_labels, USER).select(BUSINESS, "node")
    business_labels = (
        review_edges.select(BUSINESS).distinct().withColumn("node", F.col(BUSINESS))
    )
    nodes = _union_nodes(user_labels, business_labels).withColumnRenamed(
        "node", "label"
    )
    labelled = checkpoint(_resolve_labels(nodes, _contract_graph(business_edges)))

    is_business = F.col("node_type") == "business"
    components = labelled.groupBy("label").agg(
        F.min(F.when(is_business, F.col("node_id"))).alias("component"),
        F.count_if(~is_business).alias("n_users"),
        F.count_if(is_business).alias("n_businesses"),
    )
    return join_skewed(labelled, components, "label").drop("label")


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract edges until none remain, returning one ``(node, leader)`` mapping per iteration.

    A node's leader is the highest-priority node among itself and its neighbours. Priority is
    ``floor(log2(degree))``, so hubs absorb their neighbours immediately, with ties broken by a
    per-iteration hash, so paths shrink by a constant factor. The number of iterations is
    logarithmic in the number of nodes, regardless of graph diameter.

    Each iteration is materialized as a table. A checkpoint would retain Spark's size estimate,
    which every join multiplies, until computing the estimate takes longer than the job itself.
    """
    mappings = []
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        remaining = scratch.save(_symmetrize_edges(edges))
        while remaining.n_rows:
            edges, tiebreaker = remaining.rows, F.xxhash64(F.lit(len(mappings)), "node")
            priority = F.struct(F.floor(F.log2(F.count("*"))), tiebreaker, "node")
            nodes = edges.groupBy("node").agg(priority.alias("strength"))
            messages = join_skewed(edges, nodes, "node").select("neighbour", "strength")
            leader = F.max("strength")["node"].alias("leader")
            leaders = scratch.keep(
                scratch.save(nodes.union(messages).groupBy("node").agg(leader))
            )
            mappings.append(leaders.rows)
            contracted = (
                edges.filter(F.col("node") < F.col("neighbour"))
                .join(leaders.lookup, "node")
                .select(
                    F.col("neighbour").alias("node"), F.col("leader").alias("other")
                )
                .join(leaders.lookup, "node")
                .select("leader", "other")
            )
            previous, remaining = remaining, scratch.save(_symmetrize_edges(contracted))
            scratch.drop(previous)
    return mappings


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return a two-column edge list in both directions, without duplicates or self-loops."""
    src, dst = edges.columns
    directions = (
        F.struct(F.col(start).alias("node"), F.col(end).alias("neighbour"))
        for start, end in ((src, dst), (dst, src))
    )
    return (
        edges.filter(F.col(src) != F.col(dst))
        .select(F.inline(F.array(*directions)))
        .distinct()
    )


def _resolve_labels(rows: DataFrame, mappings: list[DataFrame]) -> DataFrame:
    """Map ``label`` to its final leader, resolving the smaller, later mappings first."""
    if not mappings:
        return rows
    resolved = _resolve_labels(mappings[0].toDF("node", "label"), mappings[1:])
    label_lookup = resolved.select(
        F.col("node").alias("label"), F.col("label").alias("final")
    )
    joined = rows.join(label_lookup, "label", "left")
    return joined.withColumn("label", F.coalesce("final", "label")).drop("final")


def _union_nodes(users: DataFrame, businesses: DataFrame) -> DataFrame:
    users, businesses = (
        df.select(F.lit(node_type).alias("node_type"), "*").withColumnRenamed(
            side, "node_id"
        )
        for df, side, node_type in (
            (users, USER, "user"),
            (businesses, BUSINESS, "business"),
        )
    )
    return users.unionByName(businesses)
