"""Business recommendations from latent factors learned from all ratings.

Each rating is a user-business edge whose weight increases with its stars. A few power iterations
find the leading singular vectors of the degree-normalised adjacency matrix, in time linear in the
number of edges. Affinity is the dot product of user and business factors plus a popularity term.

Users are not scored against all businesses. Candidates are scanned in descending order of a score
bound based on popularity and vector norm. The scan stops once no remaining candidate can enter the
user's top k, so the results are exact. Only the first block is broadcast. It sets a score threshold
for each user, and a shuffle pairs users with the later blocks that could exceed their threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.stars import MIDDLE_STARS, clip_stars, is_finite
from starsift.models.ratings import fit_ratings, clip_ratings
from starsift.operators.links import BUSINESS, OTHER_SIDE, USER, BipartiteGraph
from starsift.operators.ranking import rank_all, top_k_per_group
from starsift.operators.reviews import filter_not_null
from starsift.operators.skew import join_skewed
from starsift.scratch import SavedTable, ScratchSpace
from starsift.workers import Batches, map_chunks, pieces
from starsift.workspace import stage_table

# Each task holds one block of businesses and roughly one group of users, and scores page by page.
BLOCK_BUSINESSES = 1 << 16
GROUP_USERS = 1 << 14
_PAGE_BUSINESSES = 128

_FACTORS = [f"factor_{i}" for i in range(32)]
_ITERATIONS = 4
# Added to each node's weighted degree so that a low-degree node cannot dominate a factor.
_SMOOTHING = {USER: 1.0, BUSINESS: 5.0}
_POPULARITY_WEIGHT = 2.0
# Components with an eigenvalue below this fraction of the largest are damped as noise.
_NOISE = 1e-4
# Affinities are rounded to this many decimals so that summation order does not affect ranks.
_DIGITS = 10
# Safety margin that prevents floating-point error from making an upper bound too tight.
_SLACK = 1 + 1e-12


def recommend_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` unreviewed businesses by ``affinity``, or all if fewer exist.

    Ties are broken by popularity. ``predicted_stars`` is the user's predicted rating.
    """
    require_at_least(1, k=k)
    stars = F.when(is_finite(F.col("stars")), clip_stars(F.col("stars")))
    weight = (F.coalesce(F.avg(stars), F.lit(MIDDLE_STARS)) / 5) ** 2
    edges = stage_table(
        filter_not_null(reviews, USER, BUSINESS)
        .groupBy(USER, BUSINESS)
        .agg(weight.alias("weight"))
    )
    user_factors, business_factors = _factorise(edges)
    popularity = (
        _POPULARITY_WEIGHT * F.col("total") / edges.agg(F.sum("weight")).scalar()
    )
    ranking = stage_table(
        rank_all(business_factors, [F.round("total", _DIGITS).desc(), BUSINESS]).select(
            BUSINESS,
            (F.col("rank") - 1).alias("place"),
            "vector",
            popularity.alias("popularity"),
        )
    )
    users = (
        filter_not_null(reviews, USER)
        .select(USER)
        .distinct()
        .join(user_factors, USER, "left")
    )
    top_candidates = _find_top_candidates(
        users, edges.join(ranking, BUSINESS).select(USER, "place"), ranking, k
    )
    recommendations = top_candidates.join(ranking, "place").select(
        USER, "rank", BUSINESS, "affinity"
    )
    return fit_ratings(clip_ratings(reviews), iterations=2).predict(recommendations)


def _factorise(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the users and businesses, each with its ``total`` weight and factor ``vector``."""
    degrees = {
        side: edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_total"))
        for side in OTHER_SIDE
    }
    scales = {
        side: F.sqrt(F.col(f"{side}_total") + smoothing)
        for side, smoothing in _SMOOTHING.items()
    }
    for side, degree in degrees.items():
        edges = join_skewed(edges, degree, side).withColumn(
            "weight", F.col("weight") / scales[side]
        )

    with BipartiteGraph(edges) as graph:

        def propagate_from(side: str, nodes: DataFrame) -> DataFrame:
            sums = (F.expr(f"sum(weight * {name}) AS {name}") for name in _FACTORS)
            messages = graph.send(nodes.select(side, *_FACTORS), side)
            dst_side = OTHER_SIDE[side]
            return messages.groupBy(dst_side).agg(
                F.max(f"{dst_side}_total").alias("total"), *sums
            )

        initial_factors = (
            f"hash({BUSINESS}, '{name}') / 2e9 AS {name}" for name in _FACTORS
        )
        businesses = degrees[BUSINESS].selectExpr(BUSINESS, *initial_factors)
        for _ in range(_ITERATIONS):
            businesses = stage_table(
                propagate_from(USER, propagate_from(BUSINESS, businesses))
            )
        users = stage_table(propagate_from(BUSINESS, businesses))

    basis = _compute_whitening_matrix(businesses)

    def project_factors(nodes: DataFrame, side: str, exponent: float) -> DataFrame:
        def project_batches(batches: Batches) -> Iterator[tuple]:
            for batch in batches:
                scale = (batch["total"].to_numpy() + _SMOOTHING[side]) ** exponent
                yield batch[side], batch["total"], list(
                    _to_factor_matrix(batch) @ basis * scale[:, None]
                )

        return map_chunks(
            nodes, project_batches, f"{side} string, total double, vector array<double>"
        )

    return project_factors(users, USER, -0.5), project_factors(
        businesses, BUSINESS, 0.5
    )


def _to_factor_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in _FACTORS])


def _compute_whitening_matrix(businesses: DataFrame) -> np.ndarray:
    """Compute the small matrix that decorrelates the business factors and equalises their norms."""

    def compute_partial_gram(batches: Batches) -> Iterator[tuple]:
        for factors in map(_to_factor_matrix, batches):
            yield np.arange(len(_FACTORS) ** 2), (factors.T @ factors).ravel()

    gram = np.zeros((len(_FACTORS), len(_FACTORS)))
    by_cell = map_chunks(
        businesses, compute_partial_gram, "cell int, product double"
    ).groupBy("cell")
    for cell, product in by_cell.sum("product").collect():
        gram.flat[cell] = product
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / np.sqrt(np.abs(eigenvalues) + _NOISE * (eigenvalues[-1] or 1))


def _find_top_candidates(
    users: DataFrame, reviewed: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return top-k ``(user_id, place, affinity, rank)`` rows, pruning blocks by score bound."""
    empty_top_k = {
        "place": F.lit([-1] * k).cast("array<long>"),
        "affinity": F.lit([-np.inf] * k),
    }
    vector = F.coalesce("vector", F.lit([0.0] * len(_FACTORS))).alias("vector")
    with ScratchSpace(users.sparkSession, "recommendations") as scratch:
        user_factors = scratch.save(
            users.select(USER, vector), reach=F.avg(_vector_norm())
        )
        ranking = _order_by_score_bound(ranking, user_factors.totals["reach"])
        by_block = ranking.groupBy("block")
        block_maxima = sorted(
            by_block.agg(F.max("length"), F.max("popularity")).collect()
        )
        if not block_maxima:
            return _explode_recommendations(
                scratch.keep(user_factors).rows.withColumns(empty_top_k)
            )
        seen = (
            reviewed.join(ranking.select("place", "turn", "block"), "place")
            .groupBy(USER, "block")
            .agg(F.collect_list("turn").alias("seen"))
        )
        remaining_maxima = np.max([(0, 0, -np.inf), *block_maxima[1:]], axis=0)[1:]
        first_block = _Offers.of(
            ranking.filter("block = 0").toArrow(), *remaining_maxima
        )
        parallelism = users.sparkSession.sparkContext.defaultParallelism
        queries = (
            user_factors.rows.repartition(
                max(parallelism, math.ceil(user_factors.n_rows / GROUP_USERS)), USER
            )
            .join(seen.filter("block = 0"), USER, "left")
            .withColumns(empty_top_k)
        )
        vector_if_active = F.when(F.col("is_open"), F.col("vector"))
        top_k_lists = scratch.save(
            _with_offers(queries, first_block).withColumn("vector", vector_if_active),
            n_open=F.count_if("is_open"),
        )
        scratch.keep(top_k_lists)
    completed = _explode_recommendations(top_k_lists.rows.filter("NOT is_open"))
    if not top_k_lists.totals["n_open"]:
        return completed
    candidates = _explode_recommendations(top_k_lists.rows.filter("is_open")).union(
        _later_entries(top_k_lists, seen, ranking, block_maxima)
    )
    merged = top_k_per_group(
        candidates.drop("rank"), [USER], [F.desc("affinity"), "place"], k
    )
    return completed.unionByName(merged)


def _order_by_score_bound(ranking: DataFrame, reach: float) -> DataFrame:
    """Assign a scan position (``turn``) and ``block`` by score upper bound at user norm ``reach``.

    Ordering by popularity alone would let one unpopular, high-norm vector delay early termination
    for every user until it is scanned.
    """
    score_bound = F.col("length") * reach + F.col("popularity")
    position = F.col("rank") - 1
    return stage_table(
        rank_all(
            ranking.withColumn("length", _vector_norm()), [score_bound.desc(), "place"]
        )
        .withColumns(
            {
                "turn": position,
                "block": F.floor(position / BLOCK_BUSINESSES).cast("int"),
            }
        )
        .select("block", "turn", "place", "vector", "length", "popularity")
    )


def _later_entries(
    top_k_lists: SavedTable, seen: DataFrame, ranking: DataFrame, block_maxima: list
) -> DataFrame:
    """Return candidates from blocks after the first for users whose top k is not yet final.

    ``block_maxima`` holds each block's ID, maximum norm and maximum popularity. A block is
    replicated once per group of users that needs it, with as many tasks as there are replicas.
    """
    block_ids, max_norms, max_popularity = (
        F.lit(list(values)) for values in zip(*block_maxima, strict=True)
    )

    def can_improve_top_k(block: Column) -> Column:
        bound = (
            F.col("reach") * max_norms[block] + max_popularity[block] + 10.0**-_DIGITS
        )
        return (block > 0) & (F.array_min("affinity") < bound)

    def score_cogroup(users: pa.Table, block: pa.Table) -> pa.Table:
        field_types = pa.string(), pa.list_(pa.int64()), pa.list_(pa.float64())
        schema = pa.schema(zip([USER, "place", "affinity"], field_types, strict=True))
        candidates = _Offers.of(block, 0, -np.inf)
        results = []
        for batch in users.to_batches():
            for user_ids, _, indices, affinities, _ in map(
                candidates.improve, pieces(batch)
            ):
                new_scores = np.where(
                    np.isin(indices, candidates.places), affinities, -np.inf
                )
                results.append(
                    pa.record_batch(
                        [user_ids, indices, list(new_scores)], schema=schema
                    )
                )
        return pa.Table.from_batches(results, schema)

    user_blocks = (
        top_k_lists.rows.filter("is_open")
        .withColumn("reach", _vector_norm())
        .withColumn("block", F.explode(F.filter(block_ids, can_improve_top_k)))
    )
    user_counts = dict(user_blocks.groupBy("block").count().collect())
    group_counts = [
        math.ceil(user_counts.get(block, 0) / GROUP_USERS)
        for block in range(len(block_maxima))
    ]
    n_groups = F.lit(group_counts)[F.col("block")]
    cogroup_keys = ["block", "group"]
    num_partitions = max(sum(group_counts), 1)
    replicated_blocks = (
        ranking.filter(n_groups > 0)
        .withColumn("group", F.explode(F.sequence(F.lit(0), n_groups - 1)))
        .repartition(num_partitions, *cogroup_keys)
    )
    scored = (
        user_blocks.join(seen, [USER, "block"], "left")
        .withColumn("group", F.pmod(F.xxhash64(USER), n_groups).cast("int"))
        .repartition(num_partitions, *cogroup_keys)
        .groupBy(*cogroup_keys)
        .cogroup(replicated_blocks.groupBy(*cogroup_keys))
        .applyInArrow(
            score_cogroup, f"{USER} string, place array<long>, affinity array<double>"
        )
    )
    return _explode_recommendations(scored)


def _vector_norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))


def _explode_recommendations(top_k_lists: DataFrame) -> DataFrame:
    return (
        top_k_lists.select(USER, F.posexplode(F.arrays_zip("place", "affinity")))
        .select(USER, "col.*", (F.col("pos") + 1).alias("rank"))
        .filter(F.col("affinity") > -np.inf)
    )


@dataclass(frozen=True)
class _Offers:
    """A block of candidate businesses. Bounds are suffix maxima over this and later blocks."""

    first_turn: int
    places: np.ndarray
    vectors: np.ndarray
    popularity: np.ndarray
    length_bounds: np.ndarray
    popularity_bounds: np.ndarray

    @classmethod
    def of(
        cls, block: pa.Table, max_remaining_norm: float, max_remaining_popularity: float
    ) -> "_Offers":
        block = block.sort_by("turn")

        def compute_suffix_max(name: str, max_remaining: float) -> np.ndarray:
            return np.maximum.accumulate(
                np.append(block[name].to_numpy(), max_remaining)[::-1]
            )[::-1]

        return cls(
            block["turn"][0].as_py(),
            block["place"].to_numpy(),
            _lists_to_matrix(block["vector"].combine_chunks()),
            block["popularity"].to_numpy(),
            compute_suffix_max("length", max_remaining_norm),
            compute_suffix_max("popularity", max_remaining_popularity),
        )

    def improve(self, users: pa.RecordBatch) -> tuple:
        """Merge this block into each user's top k and flag the results that may still change."""
        user_vectors = _lists_to_matrix(users["vector"])
        top_indices = _lists_to_matrix(users["place"])
        top_scores = _lists_to_matrix(users["affinity"])
        user_norms = np.linalg.norm(user_vectors, axis=1) * _SLACK
        k = top_indices.shape[1]
        seen_rows = users["seen"].value_parent_indices().to_numpy()
        seen_offsets = users["seen"].flatten().to_numpy() - self.first_turn

        def can_improve_top_k(start: int) -> np.ndarray:
            # A business that ties with the k-th score can still win on popularity rank.
            bound = (
                user_norms * self.length_bounds[start] + self.popularity_bounds[start]
            )
            return (top_scores[:, -1] <= np.round(bound, _DIGITS)) & (bound > -np.inf)

        for start in range(0, len(self.places), _PAGE_BUSINESSES):
            page = slice(start, min(start + _PAGE_BUSINESSES, len(self.places)))
            rows = np.flatnonzero(is_active := can_improve_top_k(start))
            if not len(rows):
                break
            scores = np.round(
                user_vectors[rows] @ self.vectors[page].T + self.popularity[page],
                _DIGITS,
            )
            seen_mask = (
                is_active[seen_rows]
                & (seen_offsets >= page.start)
                & (seen_offsets < page.stop)
            )
            scores[
                np.searchsorted(rows, seen_rows[seen_mask]),
                seen_offsets[seen_mask] - start,
            ] = -np.inf
            meets_threshold = scores.max(axis=1) >= top_scores[rows, -1]
            rows = rows[meets_threshold]
            scores = scores[meets_threshold]
            candidates = np.hstack(
                [top_indices[rows], np.broadcast_to(self.places[page], scores.shape)]
            )
            scores = np.hstack([top_scores[rows], scores])
            order = np.lexsort((candidates, -scores))[:, :k]
            top_indices[rows] = np.take_along_axis(candidates, order, axis=1)
            top_scores[rows] = np.take_along_axis(scores, order, axis=1)
        return (
            users[USER],
            users["vector"],
            list(top_indices),
            list(top_scores),
            can_improve_top_k(-1),
        )


def _lists_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return np.array(list_array.flatten()).reshape(len(list_array), -1)


def _with_offers(users: DataFrame, offers: _Offers) -> DataFrame:
    broadcast_block = users.sparkSession.sparkContext.broadcast(offers)
    array_fields = "vector array<double>, place array<long>, affinity array<double>"
    schema = f"{USER} string, {array_fields}, is_open boolean"
    return map_chunks(
        users, lambda batches: map(broadcast_block.value.improve, batches), schema
    )
