"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

MinHash signatures use one-permutation hashing with optimal densification (Shrivastava, 2017), so
each shingle is hashed once regardless of signature length. Documents that share an LSH band are
compared along star-graph edges using their full shingle sets.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm import star_edges
from starsift.llm.hashes import distinct, mix64
from starsift.llm.rows import (
    ROW_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    left_join_as_struct,
    row_key,
    encode_utf8,
)
from starsift.llm.union_find import with_root
from starsift.scratch import SavedTable, ScratchSpace
from starsift.workers import map_rows

_BAND_ROWS = 5
# The members of a large bucket are compared with its hubs in groups of roughly this size.
_MEMBERS_PER_GROUP = 64
_SIGNATURE_SCHEMA = (
    "id long, print long, n_shingles long, fingerprint binary, "
    "sketch array<long>, bands array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 3e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents and return the id, ``n_shingles``, ``component_id`` and ``kept`` of each.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's shingle set
    holds its distinct n-grams of ``shingle_words`` words; a shorter document is a single shingle.
    Documents match if their sets meet the Jaccard ``similarity`` threshold. ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true if it equals the document's id. The
    false negative rate at the threshold is about ``miss_rate``; there are no false positives.

    Texts are never truncated. Null and blank texts have an empty shingle set and match nothing.
    Null ids sort last; a component with only null ids has a null id and is kept. Duplicate input
    rows each produce an output row. Only the id and text columns are read.
    """
    with ScratchSpace(docs.sparkSession, "near-dedup") as scratch:
        texts = docs.select(
            *row_key(id_col, text_col), encode_utf8(text_col).alias("text")
        )
        clusters = _build_clusters(scratch, texts, similarity, shingle_words, miss_rate)
        result = clusters.select(
            F.nullif("id", F.lit(NULL_ID_SENTINEL)).alias(id_col),
            "n_shingles",
            F.nullif("first.id", F.lit(NULL_ID_SENTINEL)).alias("component_id"),
            (F.col("id") == F.col("first.id")).alias("kept"),
        )
        return scratch.keep(scratch.save(result)).rows


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 3e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`cluster_near_duplicates` cluster.

    The row with the smallest id is kept, with ties broken by a hash of the text. Among rows with
    the same id and text, the choice is arbitrary.
    """
    key = row_key(id_col, text_col)
    with ScratchSpace(docs.sparkSession, "near-dedup") as scratch:
        texts = docs.select(*key, encode_utf8(text_col).alias("text"))
        duplicate_keys = scratch.save(
            _build_clusters(scratch, texts, similarity, shingle_words, miss_rate)
            .groupBy(
                *ROW_KEY_COLUMNS,
                (F.struct(*ROW_KEY_COLUMNS) == F.col("first")).alias("stays"),
            )
            .count()
            .filter("NOT stays OR count > 1"),
            n_repeated=F.count_if("stays"),
        )
        scratch.keep(duplicate_keys)
    joined, duplicate_col = left_join_as_struct(docs, key, duplicate_keys.lookup)
    deduped = joined.filter(F.isnull(duplicate_col))
    if duplicate_keys.totals["n_repeated"]:
        deduped = deduped.union(
            joined.filter(F.col(duplicate_col)["stays"]).dropDuplicates([duplicate_col])
        )
    return deduped.drop(duplicate_col)


class OnePermutationMinHash:
    """Compute MinHash signatures of ``n_bins`` values from a single hash per shingle."""

    def __init__(self, n_bins: int):
        self._n_bins = n_bins
        self._edges = np.array([(n << 64) // n_bins for n in range(n_bins)], np.uint64)
        # Each row defines one bin's fixed random probe order; the lowest value is probed first.
        self._probe_order = mix64(np.arange(n_bins**2, dtype=np.uint64)).reshape(
            n_bins, -1
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each bin. ``hashes`` must be sorted.

        An empty bin takes the value of the first non-empty bin in its probe order.
        """
        min_indices = np.searchsorted(hashes, self._edges)
        is_filled = min_indices < np.append(min_indices[1:], len(hashes))
        filled = np.flatnonzero(is_filled)
        empty = np.flatnonzero(~is_filled)
        min_indices[empty] = min_indices[
            filled[self._probe_order[empty][:, filled].argmin(axis=1)]
        ]
        return hashes[min_indices]


def _build_clusters(
    scratch: ScratchSpace,
    texts: DataFrame,
    similarity: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, and the smallest key in its cluster as ``first``."""
    require_at_least(1, shingle_words=shingle_words)
    n_bands = star_edges.compute_num_bands(similarity, _BAND_ROWS, miss_rate)
    signatures = scratch.save(
        map_rows(
            texts,
            partial(_compute_minhash_signatures, shingle_words, n_bands),
            _SIGNATURE_SCHEMA,
        )
    )
    # Collapse documents with identical shingle sets into a single node.
    distinct_sets = scratch.save(
        signatures.rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(F.struct(*ROW_KEY_COLUMNS)).alias("first"),
            *(F.first(name).alias(name) for name in ("sketch", "bands")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = star_edges.find_candidate_buckets(scratch, distinct_sets.rows)
    candidates = scratch.save(
        distinct_sets.rows.join(members.rows.select("node").distinct(), "node").select(
            "first.*", "node", "sketch"
        )
    )
    candidate_texts = scratch.save(
        texts.join(candidates.lookup, ROW_KEY_COLUMNS).select("node", "text").distinct()
    )
    similarity_check = star_edges.SimilarityCheck(
        similarity,
        sketches=candidates.only("node", "sketch"),
        plausible=_sketches_may_match(n_bands * _BAND_ROWS, similarity, miss_rate / 10),
        confirm=partial(
            _filter_similar_pairs,
            scratch,
            candidate_texts.rows,
            shingle_words,
            similarity,
        ),
        shingle_sets=partial(_build_shingle_sets, candidate_texts.rows, shingle_words),
    )
    roots = star_edges.cluster_with_star_edges(scratch, members, similarity_check)

    nodes = with_root(distinct_sets.rows.select("fingerprint", "node", "first"), roots)
    canonical_keys = scratch.save(
        nodes.groupBy("root").agg(F.min("first").alias("first"))
    )
    assignments = nodes.drop("first").join(canonical_keys.rows, "root")
    return signatures.rows.join(assignments, "fingerprint", "left").select(
        *ROW_KEY_COLUMNS,
        "n_shingles",
        F.coalesce("first", F.struct(*ROW_KEY_COLUMNS)).alias("first"),
    )


def _compute_minhash_signatures(
    shingle_words: int, n_bands: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    n_bins = n_bands * _BAND_ROWS
    hasher = OnePermutationMinHash(n_bins)
    # Salt each minimum by bin so that bins sharing a shingle still produce independent bits.
    salts = mix64(np.arange(n_bins, dtype=np.uint64))
    bits = np.zeros(64 * math.ceil(n_bins / 64), bool)
    for *key, text in rows:
        if words := text.lower().split():
            hashes = _hash_shingles(words, shingle_words)
            minima = mix64(hasher.signature(hashes) ^ salts).view(np.int64)
            bits[:n_bins] = minima < 0
            sketch = np.packbits(bits).view(np.int64)
            bands = minima.reshape(n_bands, _BAND_ROWS).sum(axis=1)
            yield *key, len(hashes), xxhash.xxh3_128_digest(hashes), sketch, bands
        else:
            yield *key, 0, None, None, None


def _hash_shingles(words: list[bytes], shingle_words: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(shingle_words, len(words))
    hashes = word_hashes[: len(words) - width + 1]
    for offset in range(1, width):
        hashes = (
            hashes * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + len(hashes)]
        )
    return distinct(mix64(hashes))


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, nodes: SavedTable
) -> DataFrame:
    def hash_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, text in rows:
            yield node, _hash_shingles(text.lower().split(), shingle_words).view(
                np.int64
            )

    node_texts = texts.join(nodes.lookup, "node")
    return map_rows(
        node_texts, hash_rows, "node long, shingles array<long>", batch_rows=128
    )


def _sketches_may_match(n_bins: int, similarity: float, miss_rate: float) -> Column:
    """Check whether the Hamming distance between two sketches is small enough for a match.

    The cutoff rejects a similar pair with probability at most ``miss_rate``.
    """
    flip_prob = (1 - similarity) / 2
    distance_pmf = reduce(np.convolve, [[1 - flip_prob, flip_prob]] * n_bins)
    max_distance = int(np.count_nonzero(np.cumsum(distance_pmf[::-1]) > miss_rate)) - 1
    word_indices = range(math.ceil(n_bins / 64))
    return (
        F.expr(
            " + ".join(
                f"bit_count(sketch[{n}] ^ hub_sketch[{n}])" for n in word_indices
            )
        )
        <= max_distance
    )


def _filter_similar_pairs(
    scratch: ScratchSpace,
    texts: DataFrame,
    shingle_words: int,
    similarity: float,
    pairs: SavedTable,
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    To avoid shuffling a text once per pair, each member is assigned to one group (``cell``) with
    other members of the same hub, and each hub is replicated once to every group that needs it.
    """
    n_groups = F.pow(
        F.lit(2), F.ceil(F.log2(F.ceil(F.max("crowd") / _MEMBERS_PER_GROUP)))
    ).cast("long")
    group_key = F.xxhash64(F.min("hub"), F.pmod(F.xxhash64("node"), n_groups)).alias(
        "cell"
    )
    members = pairs.rows.groupBy("node").agg(
        group_key, F.collect_list("hub").alias("hubs")
    )
    hubs = members.select(F.explode("hubs").alias("node"), "cell").distinct()
    assignments = scratch.save(members.unionByName(hubs, allowMissingColumns=True))
    groups = (
        texts.join(assignments.lookup, "node")
        .select("cell", "node", "hubs", "text")
        .repartition("cell")
        .sortWithinPartitions("cell", F.isnotnull("hubs"))
    )
    return map_rows(
        groups,
        partial(_verify_candidate_pairs, shingle_words, similarity),
        "hub long, node long",
    )


def _verify_candidate_pairs(
    shingle_words: int, similarity: float, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for _, group in itertools.groupby(rows, itemgetter(0)):
        hub_shingles = {}
        for _, node, hubs, text in group:
            words = text.lower().split()
            shifted = (
                words[offset:] for offset in range(min(shingle_words, len(words)))
            )
            shingles = set(map(b" ".join, zip(*shifted, strict=False)))
            if hubs is None:
                hub_shingles[node] = shingles
            for hub in hubs or ():
                n_common = len(shingles & hub_shingles[hub])
                if (
                    n_common / (len(shingles) + len(hub_shingles[hub]) - n_common)
                    >= similarity
                ):
                    yield hub, node
