"""Exact top-k inner product search over vectors bucketed by norm (based on Teflioudi's LEMP).

An inner product is two norms times a cosine. Once a query has k results, its k-th score and a
bucket's largest norm give the minimum cosine an item in that bucket needs. Above 1, the bucket is
skipped. Near 1, few directions qualify, so candidates are pruned on a few coordinates. Otherwise
they are pruned by norm. The remaining candidates are scored exactly.

Spark partitions the items into shards by descending norm and the queries into blocks. An initial
search over the highest-norm items determines which shards each query needs to probe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.operators.ranking import top_k_per_group
from starsift.scratch import ScratchSpace
from starsift.workers import Batches, map_chunks

BUCKET_ROWS = 1024
# At or above this local cosine threshold, coordinate pruning outperforms norm pruning.
COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 4
_VERIFIED_AT_ONCE = 1 << 13
# Floating-point bounds are widened by this tolerance so rounding never prunes a valid result.
_SLACK = 1e-6
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def quantise(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    shard_rows: int = 1 << 15,
    block_rows: int = 1 << 13,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id``, ``rank``, the item id and ``score``.

    Vectors are integer arrays (see :func:`quantise`), so scores and ties are exact. Ties are broken
    by smallest id, and items with the query's own id are excluded. Each task processes one shard of
    about ``shard_rows`` items and one block of about ``block_rows`` queries at a time.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded, and
    scores are clamped to the signed 64-bit range. Neither items nor queries are deduplicated.
    The result is empty if either input is empty.
    Other columns are not read.
    """
    require_at_least(1, k=k, shard_rows=shard_rows, block_rows=block_rows)
    with ScratchSpace(items.sparkSession, "top-k-search") as scratch:
        vectors = scratch.keep(
            scratch.save(_with_vector_norms(items, id_col, vector_col))
        ).rows
        shard, shard_max_norms = _shard_by_norm(vectors, shard_rows)
        seeds = vectors.orderBy(F.desc("length")).limit(BUCKET_ROWS + k).toArrow()
        routed = _route_queries(
            _with_vector_norms(queries, id_col, vector_col), seeds, shard_max_norms, k
        )
        saved_queries = scratch.keep(scratch.save(routed))

    n_blocks = max(1, math.ceil(saved_queries.n_rows / block_rows))
    replicated_queries = saved_queries.rows.filter("n_shards > 0").select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard"),
        F.pmod(F.hash("row"), F.lit(n_blocks)).alias("block"),
    )
    replicated_items = vectors.select(
        "*",
        shard.alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
    )

    def search_shard(query_block: pa.Table, item_shard: pa.Table) -> pa.Table:
        query_idx, ids, scores = search(
            query_block, item_shard, query_block["floor"].to_numpy(), k
        )
        columns = [
            query_block["row"].take(query_idx),
            query_block["id"].take(query_idx),
            ids,
            scores,
        ]
        return pa.table(columns, names=["row", "query_id", "id", "score"])

    shard_results = (
        replicated_queries.groupBy("shard", "block")
        .cogroup(replicated_items.groupBy("shard", "block"))
        .applyInArrow(search_shard, "row long, query_id long, id long, score long")
    )
    top_k = top_k_per_group(shard_results, ["row"], [F.desc("score"), "id"], k)
    return top_k.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _with_vector_norms(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        rows.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>"))
        .toDF("id", "vector")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("length", F.sqrt(squared_norm))
        .filter("id IS NOT NULL AND length IS NOT NULL")
    )


def _shard_by_norm(vectors: DataFrame, shard_rows: int) -> tuple[Column, np.ndarray]:
    """Return a shard id column (largest norms first) and an upper bound on each shard's norms.

    Norms are binned in 4% steps, giving at most about a thousand bins. Each vector gets a hashed
    offset within its bin, so shards stay balanced even when many vectors have the same norm.
    """
    norm_bin = F.floor(16 * F.log2(F.col("length") + 1))
    bins = vectors.groupBy(norm_bin).agg(F.count("*"), F.max("length")).collect()
    bin_ids, counts, max_norms = map(
        list, zip(*sorted(bins or [(0, 1, 0.0)])[::-1], strict=True)
    )
    ends = np.cumsum(counts)
    start, count = (
        F.map_from_arrays(F.lit(bin_ids), F.lit(values))[norm_bin.cast("int")]
        for values in ((ends - counts).tolist(), counts)
    )
    shard = F.floor((start + F.pmod(F.xxhash64("row"), count)) / shard_rows).cast("int")
    first_bins = np.searchsorted(ends, np.arange(0, ends[-1], shard_rows), "right")
    return shard, np.array(max_norms)[first_bins]


def _route_queries(
    queries: DataFrame, seeds: pa.Table, shard_max_norms: np.ndarray, k: int
) -> DataFrame:
    """Add each query's score threshold (``floor``) and the number of shards that could meet it."""

    def route_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            thresholds = np.full(len(batch), _LOWEST)
            query_idx, _, scores = search(pa.table(batch), seeds, thresholds, k)
            thresholds = _update_score_thresholds(thresholds, query_idx, scores, k)
            min_projections = _min_required_projections(
                thresholds, batch["length"].to_numpy()
            )
            n_shards = np.searchsorted(
                -shard_max_norms * (1 + _SLACK), -min_projections, "right"
            )
            yield *batch.columns, thresholds, n_shards

    input_schema = queries.schema.toNullable().toDDL()
    return map_chunks(
        queries, route_batches, f"{input_schema}, floor long, n_shards int"
    )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_dims: int) -> "_Vectors":
        list_array = table["vector"].combine_chunks()
        values = np.zeros((len(list_array), n_dims), np.int64)
        values[np.arange(n_dims) < list_array.value_lengths().to_numpy()[:, None]] = (
            list_array.flatten()
        )
        return cls(table["id"].to_numpy(), values, table["length"].to_numpy())

    def __getitem__(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[rows], self.values[rows], self.lengths[rows])

    @property
    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


def search(
    queries: pa.Table, items: pa.Table, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` items meeting its threshold, as query index, item id, score."""
    list_arrays = [table["vector"].combine_chunks() for table in (queries, items)]
    n_dims = max(
        np.max(array.value_lengths().to_numpy(), initial=1) for array in list_arrays
    )
    query_vectors = _Vectors.of(queries, n_dims)
    item_vectors = _Vectors.of(items, n_dims)
    item_vectors = item_vectors[np.lexsort((item_vectors.ids, -item_vectors.lengths))]
    top_k = np.zeros((3, 0), np.int64)
    for start in range(0, len(items), BUCKET_ROWS):
        bucket = item_vectors[start : start + BUCKET_ROWS]
        query_idx, item_idx = _find_candidate_pairs(query_vectors, bucket, thresholds)
        scores = _compute_exact_inner_products(
            query_vectors, query_idx, bucket, item_idx
        )
        is_match = (scores >= thresholds[query_idx]) & (
            query_vectors.ids[query_idx] != bucket.ids[item_idx]
        )
        top_k = np.hstack(
            [top_k, np.stack([query_idx, bucket.ids[item_idx], scores])[:, is_match]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        top_k = top_k[:, _ranks(top_k[0]) <= k]
        thresholds = _update_score_thresholds(thresholds, top_k[0], top_k[2], k)
    return tuple(top_k)


def _find_candidate_pairs(
    queries: _Vectors, bucket: _Vectors, thresholds: np.ndarray
) -> np.ndarray:
    """Find query-item pairs that may meet the threshold, choosing a pruning method per query."""
    min_projections = (
        _min_required_projections(thresholds, queries.lengths)
        - _SLACK * bucket.lengths[0]
    )
    cosines = min_projections / max(bucket.lengths[0], 1)
    pairs = [np.zeros((2, 0), np.int64)]
    for query_mask, prune, bounds in (
        (cosines < COORDINATE_COSINE, _by_length, min_projections),
        ((cosines >= COORDINATE_COSINE) & (cosines <= 1), _by_coordinates, cosines),
    ):
        query_idx = np.flatnonzero(query_mask)
        for start in range(0, len(query_idx), BUCKET_ROWS):
            batch_idx = query_idx[start : start + BUCKET_ROWS]
            rows, item_idx = np.nonzero(
                prune(queries[batch_idx].directions, bucket, bounds[batch_idx])
            )
            pairs.append(np.stack([batch_idx[rows], item_idx]))
    return np.hstack(pairs)


def _by_length(
    directions: np.ndarray, bucket: _Vectors, needed: np.ndarray
) -> np.ndarray:
    """Prune items whose norm is too small for every query, then filter the rest by projection."""
    candidates = bucket.values[: np.count_nonzero(bucket.lengths >= needed.min())]
    return directions @ candidates.T.astype(float) >= needed[:, None]


def _by_coordinates(
    directions: np.ndarray, bucket: _Vectors, cosines: np.ndarray
) -> np.ndarray:
    """Prune items using each query's largest-magnitude coordinates.

    The angles of two vectors to any axis differ by at most the angle between the vectors.
    """
    max_angles = np.arccos(cosines) + _SLACK
    coordinates = bucket.directions.T
    feasible = np.ones((len(directions), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
        angles = np.arccos(directions[np.arange(len(axes)), axes].clip(-1, 1))
        low, high = (
            np.cos((angles + delta).clip(0, np.pi))[:, None]
            for delta in (max_angles, -max_angles)
        )
        feasible &= (coordinates[axes] >= low - _SLACK) & (
            coordinates[axes] <= high + _SLACK
        )
    return feasible


def _compute_exact_inner_products(
    queries: _Vectors, query_idx: np.ndarray, bucket: _Vectors, item_idx: np.ndarray
) -> np.ndarray:
    scores = np.zeros(len(query_idx), np.int64)
    for start in range(0, len(query_idx), _VERIFIED_AT_ONCE):
        batch = slice(start, start + _VERIFIED_AT_ONCE)
        operands = queries.values[query_idx[batch]], bucket.values[item_idx[batch]]
        scores[batch] = np.einsum("ij,ij->i", *operands)
    for pair in np.flatnonzero(
        queries.lengths[query_idx] * bucket.lengths[item_idx] > _HIGHEST / 2
    ):
        query = queries.values[query_idx[pair]]
        item = bucket.values[item_idx[pair]]
        scores[pair] = min(
            max(query.astype(object) @ item.astype(object), _LOWEST), _HIGHEST
        )
    return scores


def _min_required_projections(thresholds: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the minimum projection onto each query's direction needed to meet its threshold."""
    return np.where(thresholds == _LOWEST, -np.inf, thresholds / np.maximum(norms, 1))


def _ranks(query_idx: np.ndarray) -> np.ndarray:
    return np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)


def _update_score_thresholds(
    thresholds: np.ndarray, query_idx: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the thresholds, raised to the k-th best score for each query with ``k`` results."""
    thresholds = thresholds.copy()
    is_kth = _ranks(query_idx) == k
    thresholds[query_idx[is_kth]] = scores[is_kth]
    return thresholds
