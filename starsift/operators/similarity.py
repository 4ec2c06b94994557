"""Business similarity, measured as the Jaccard similarity of their user sets.

Both searches are exact. Neither enumerates all business pairs of an active user unless the bounds
below prune none of them, and a user's pairs are never all left to a single task.

Internally, each business is encoded as a numeric index, ordered by ``size`` (its user count) and
then by id. A pair consists of two such indices, ``small`` and ``large``. Users are also encoded as
numeric indices. A link is a user-business edge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.operators.links import BUSINESS, USER, compute_degrees, build_review_edges
from starsift.operators.ranking import rank_all, top_k_per_group
from starsift.operators.skew import join_in_blocks, join_skewed
from starsift.workspace import checkpoint, stage_table

_PAIR = ["small", "large"]
_DEEPENING = 4
# Tolerance that prevents floating-point error from making a filter too strict.
_SLACK = 1e-9


def similar_businesses(
    reviews: DataFrame, k: int = 10, min_shared: int = 2, short_list: int = 128
) -> DataFrame:
    """Return each business's top ``k`` neighbors that share at least ``min_shared`` users.

    For users with at most ``short_list`` businesses, pairs are enumerated directly, which takes
    bounded work per link. The adjacency lists of more active users are scanned only as deep as a
    better neighbor could be found. ``short_list`` shifts work between the two strategies and never
    changes the result.
    """
    require_at_least(1, k=k, min_shared=min_shared, short_list=short_list)
    businesses, links = _index_businesses(reviews, min_shared)
    links = stage_table(links.filter(F.col("user_size") > 1))
    is_short = F.col("user_size") <= short_list
    short_links = links.filter(is_short)
    long_links = links.filter(~is_short)
    bitmaps = stage_table(_build_long_list_bitmaps(long_links))
    pairs = _count_pairs_from_short_lists(short_links, bitmaps)
    search = _TopKNeighborSearch(businesses, k, min_shared)
    if long_links.isEmpty():
        top_k = search.best(search.partners(pairs))
    else:
        # Budget each iteration at least as much work as the short lists, so fewer are needed.
        work_budget = short_links.agg(F.zeroifnull(F.sum("user_size"))).first()[0]
        top_k = search.complete(pairs, long_links, bitmaps, work_budget)
    return search.with_ids(top_k)


def find_similar_business_pairs(
    reviews: DataFrame, threshold: float = 0.5, min_users: int = 3
) -> DataFrame:
    """Return business pairs with similarity >= ``threshold`` and at least ``min_users`` users each.

    This is a set similarity join with prefix filtering. With each business's users ordered from
    least to most active, two similar businesses must share several users in their prefixes. The
    join keys are combinations of two or three such users, which stay selective even when every
    user is very active. The exact overlap is then computed for the few candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    businesses, links = _index_businesses(reviews, min_users)
    links = stage_table(
        rank_all(links, ["user_size", USER], ["business"])
        .filter(F.col("user_size") > 1)
        .select(
            USER, "business", "size", (F.col("size") - F.col("rank")).alias("n_later")
        )
    )
    small, large = (
        stage_table(_build_prefix_keys(links, side, threshold)) for side in _PAIR
    )
    required = (threshold / (1 + threshold) - _SLACK) * (
        F.col("small_size") + F.col("large_size")
    )
    candidates = (
        join_in_blocks(small, large, "combination")
        .filter(F.col("small") < F.col("large"))
        .filter(F.least("small_reach", "large_reach") >= required)
        .select(_PAIR)
        .distinct()
    )
    return (
        _attach_business_info(_count_shared(candidates, links), businesses, *_PAIR)
        .select(
            F.least("small.id", "large.id").alias("business_a"),
            F.greatest("small.id", "large.id").alias("business_b"),
            "n_shared",
            _jaccard("n_shared", *_PAIR).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _build_prefix_keys(links: DataFrame, side: str, threshold: float) -> DataFrame:
    """Build each business's prefix-filter join keys for the given ``side`` of a pair.

    The smaller business of a pair determines the ``scheme``: the exponent of the largest power of
    two that their overlap is guaranteed to reach. Users are hashed into few enough buckets that,
    of the first ``n_first`` shared users, ``arity`` must fall into the same bucket. Only
    combinations within a bucket are therefore needed, and buckets stay small regardless of business
    size. ``reach`` is an upper bound on the overlap of a pair that matches on this key within its
    first ``n_first`` shared users.
    """
    ratio = 2 * threshold / (1 + threshold)

    def get_scheme(size: Column) -> Column:
        return F.floor(F.log2(F.ceil((ratio - _SLACK) * size) + 0.5)).cast("int")

    size, scheme = F.col("size"), F.col("scheme")
    min_size = size if side == "small" else F.ceil((threshold - _SLACK) * size)
    min_overlap = ((ratio if side == "small" else threshold) - _SLACK) * size
    # Use triples only for small businesses, and only when the threshold keeps their prefixes short.
    arity = (
        F.when(scheme == 0, 1)
        .when((scheme == 2) & F.lit(threshold >= 0.5), 3)
        .otherwise(2)
    )
    n_buckets = F.when(arity == 2, F.expr("shiftleft(1L, scheme)") - 1).otherwise(1)
    n_first = n_buckets * (arity - 1) + 1
    member = F.struct(
        F.xxhash64(USER).alias("user"), (F.col("n_later") + n_first).alias("reach")
    )
    combinations = (
        links.withColumn(
            "scheme", F.explode(F.sequence(get_scheme(min_size), get_scheme(size)))
        )
        .filter(member["reach"] >= min_overlap)
        .groupBy("business", "size", "scheme", F.pmod(member["user"], n_buckets))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("*", F.posexplode("members").alias("n_before", "member"))
        .withColumn("combination", F.xxhash64("scheme", "member.user"))
        .withColumn("reach", F.col("member.reach"))
    )
    for n_users in (2, 3):
        preceding = F.when(arity >= n_users, F.slice("members", 1, F.col("n_before")))
        combinations = combinations.select(
            *("business", "size", "scheme", "members", "combination", "reach"),
            F.posexplode(preceding.otherwise(F.array(F.lit(None)))).alias(
                "n_before", "member"
            ),
        ).withColumns(
            {
                "combination": F.xxhash64("combination", "member.user"),
                "reach": F.least("reach", "member.reach"),
            }
        )
    prefix_keys = combinations.select(
        "combination", "business", "size", F.least("reach", "size")
    )
    return prefix_keys.toDF("combination", side, f"{side}_size", f"{side}_reach")


class _TopKNeighborSearch:
    """Finds the ``k`` most similar neighbors of every business.

    Ids are only used as tie-breakers, so an order-preserving surrogate key replaces them until
    :meth:`with_ids`.
    """

    def __init__(self, businesses: DataFrame, k: int, min_shared: int):
        indexed = businesses.orderBy(BUSINESS).withColumn(
            "id", F.monotonically_increasing_id()
        )
        self._ids = stage_table(indexed)
        self._businesses = self._ids.select(
            "business", "size", F.col("id").alias(BUSINESS)
        )
        self._k = k
        self._min_shared = min_shared

    def partners(self, pairs: DataFrame) -> DataFrame:
        """Return each pair with enough shared users in both directions, with its similarity."""
        eligible = pairs.filter(F.col("n_shared") >= self._min_shared)
        sides = (
            F.struct(
                F.col(src)["number"].alias("business"),
                F.col(dst)["id"].alias("other_id"),
            )
            for src, dst in (_PAIR, reversed(_PAIR))
        )
        return _attach_business_info(eligible, self._businesses, *_PAIR).select(
            F.inline(F.array(*sides)),
            "n_shared",
            _jaccard("n_shared", *_PAIR).alias("similarity"),
        )

    def best(self, neighbors: DataFrame) -> DataFrame:
        return top_k_per_group(
            neighbors, ["business"], [F.desc("similarity"), "other_id"], self._k
        )

    def with_ids(self, top_k: DataFrame) -> DataFrame:
        """Restore the original ids of both businesses in the ranked neighbors."""
        other_ids = self._ids.select("id", BUSINESS).toDF(
            "other_id", "other_business_id"
        )
        joined = top_k.join(other_ids, "other_id").join(self._ids, "business")
        return joined.select(
            BUSINESS, "rank", "other_business_id", "n_shared", "similarity"
        )

    def complete(
        self, pairs: DataFrame, long_links: DataFrame, bitmaps: DataFrame, budget: int
    ) -> DataFrame:
        """Return the overall top ``k`` neighbors, given ``pairs`` counted over short lists only.

        Users shared through long lists are first added to those counts. Any other pair can only
        occur in long lists, which are sorted by business size because, for a given overlap, a
        smaller neighbor is more similar. Each business probes its users' lists with iterative
        deepening and stops once no unscanned entry could enter its top ``k``.
        """
        may_overlap = F.col("common_bits") != 0
        pairs = stage_table(
            pairs.filter(may_overlap | (F.col("n_shared") >= self._min_shared))
        )
        has_common_bit = F.col("common_bits").bitwiseAND(_user_hash_bit()) != 0
        long_list_counts = _count_shared(
            pairs.filter(may_overlap), long_links, has_common_bit
        )
        partial_counts = pairs.drop("common_bits").unionByName(long_list_counts)
        total_counts = partial_counts.groupBy(_PAIR).agg(
            F.sum("n_shared").alias("n_shared")
        )
        top_k = checkpoint(self.best(self.partners(total_counts)))

        eligible = compute_degrees(long_links, "business").filter(
            F.col("n_links") >= self._min_shared
        )
        members = join_skewed(
            long_links, eligible.join(bitmaps, "business"), "business"
        ).select(USER, "business", F.struct("size", "bits", "hidden").alias("mark"))
        ranked_links = checkpoint(rank_all(members, ["business"], [USER]))
        entries = ranked_links.toDF(USER, "other", "other_mark", "place")
        active, depth = ranked_links.drop("rank"), 0
        while n_active := active.count():
            start = depth + 1
            depth = max(_DEEPENING * max(depth, self._k), budget // n_active)
            probes = checkpoint(
                active.join(self._last(top_k).drop("last_id"), "business", "left")
            )
            hits = join_in_blocks(
                probes, entries.filter(F.col("place").between(start, depth)), USER
            )
            candidates = self._may_qualify(hits).distinct()
            new_neighbors = self.partners(
                _count_shared(candidates, ranked_links, has_common_bit)
            )
            top_k = checkpoint(self._merged(top_k, self.best(new_neighbors)))
            next_entries = entries.filter(F.col("place") == depth + 1)
            if next_entries.isEmpty():
                break
            frontier = active.join(next_entries, USER).select(USER, "business", "other")
            active = checkpoint(
                active.join(self._may_improve(top_k, frontier), "business", "semi")
            )
        return top_k

    def _last(self, top_k: DataFrame) -> DataFrame:
        """Return the similarity (``to_beat``) and id (``last_id``) of every ``k``-th neighbor."""
        cutoffs = top_k.filter(F.col("rank") == self._k).select(
            "business", "similarity", "other_id"
        )
        return cutoffs.toDF("business", "to_beat", "last_id")

    def _may_qualify(self, hits: DataFrame) -> DataFrame:
        """Keep pairs whose bitmap overlap bound could reach the probing business's top ``k``."""
        common_bits = F.col("mark.bits").bitwiseAND(F.col("other_mark.bits"))
        max_overlap = F.bit_count(common_bits) + F.least(
            "mark.hidden", "other_mark.hidden"
        )
        return (
            hits.filter(F.col("business") != F.col("other"))
            .withColumn("most_shared", max_overlap)
            .filter(F.col("most_shared") >= self._min_shared)
            .filter(
                _jaccard("most_shared", "mark", "other_mark") >= F.zeroifnull("to_beat")
            )
            .select(
                F.least("business", "other"),
                F.greatest("business", "other"),
                common_bits,
            )
            .toDF(*_PAIR, "common_bits")
        )

    def _merged(self, top_k: DataFrame, new_top_k: DataFrame) -> DataFrame:
        """Merge two rankings, where ``new_top_k`` was counted over long lists only.

        This undercounts pairs that also occur in a short list, but such rows are always dropped:
        ``top_k`` has either the pair with its full count, or ``k`` neighbors that outrank even that.
        """
        # Each business has at most 2 * k rows, so one shuffle serves both aggregation and ranking.
        combined = top_k.unionByName(new_top_k).repartition("business")
        max_exprs = (F.max(name).alias(name) for name in ("n_shared", "similarity"))
        return self.best(combined.groupBy("business", "other_id").agg(*max_exprs))

    def _may_improve(self, top_k: DataFrame, frontier: DataFrame) -> DataFrame:
        """Return businesses whose ``k``-th neighbor could be outranked by an unscanned entry.

        ``frontier`` holds the first unscanned entry of each list a business probes. A neighbor
        found in ``s`` of those lists cannot precede the ``s``-th smallest frontier entry, which
        gives an upper bound on its similarity.
        """
        bounds = rank_all(frontier, ["other", USER], ["business"])
        bounds = bounds.filter(F.col("rank") >= self._min_shared)
        bounds = bounds.join(self._last(top_k), "business", "left")
        upper_bound = _jaccard("rank", "business", "other")
        cutoff = F.col("to_beat")
        wins_tie = (upper_bound == cutoff) & (F.col("other.id") < F.col("last_id"))
        return (
            _attach_business_info(bounds, self._businesses, "business", "other")
            .filter(cutoff.isNull() | (upper_bound > cutoff) | wins_tie)
            .select(F.col("business.number").alias("business"))
        )


def _index_businesses(
    reviews: DataFrame, min_users: int
) -> tuple[DataFrame, DataFrame]:
    """Index the businesses with at least ``min_users`` users and return them with their links.

    Links contain the numeric indices ``user_id`` and ``business`` and their respective degrees,
    ``user_size`` and ``size``.
    """
    links = stage_table(build_review_edges(reviews))
    businesses = stage_table(
        compute_degrees(links, BUSINESS, "size")
        .filter(F.col("size") >= min_users)
        .orderBy("size", BUSINESS)
        .withColumn("business", F.monotonically_increasing_id())
    )
    users = stage_table(
        compute_degrees(links, USER, "user_size").withColumn(
            "user", F.monotonically_increasing_id()
        )
    )
    indexed = join_skewed(links.join(businesses, BUSINESS), users, USER)
    return businesses, indexed.select(
        F.col("user").alias(USER), "business", "size", "user_size"
    )


def _attach_business_info(
    rows: DataFrame, businesses: DataFrame, *columns: str
) -> DataFrame:
    """Replace the business indices in ``columns`` with ``(number, size, id)`` structs."""
    details = F.struct(
        F.col("business").alias("number"), "size", F.col(BUSINESS).alias("id")
    )
    for name in columns:
        lookup = businesses.select(
            F.col("business").alias(name), details.alias("details")
        )
        rows = rows.join(lookup, name).drop(name).withColumnRenamed("details", name)
    return rows


def _count_pairs_from_short_lists(links: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Compute ``n_shared`` per pair over users with short lists, and add its ``common_bits``.

    ``bitmaps`` is joined to the links because there are far fewer links than pairs.
    """
    with_bits = links.join(bitmaps, "business", "left").withColumn(
        "bits", F.zeroifnull("bits")
    )
    # AQE would size these partitions by their input links, not by the pairs they generate.
    n_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_bits.repartition(n_partitions, USER)
        .groupBy(USER)
        .agg(F.sort_array(F.collect_list(F.struct("business", "bits"))).alias("list"))
        .select("list", F.posexplode("list").alias("n_smaller", "large"))
        .select(
            F.explode(F.slice("list", 1, F.col("n_smaller"))).alias("small"), "large"
        )
        .select("small.business", "large.business", F.expr("small.bits & large.bits"))
        .toDF(*_PAIR, "common_bits")
        .groupBy(*_PAIR, "common_bits")
        .agg(F.count("*").alias("n_shared"))
    )


def _user_hash_bit() -> Column:
    return F.expr(f"shiftleft(1L, hash({USER}))")


def _build_long_list_bitmaps(long_links: DataFrame) -> DataFrame:
    """Hash each business's active users into a 64-bit bitmap; ``hidden`` counts the collisions."""
    bits = F.bit_or(_user_hash_bit())
    return long_links.groupBy("business").agg(
        bits.alias("bits"), (F.count("*") - F.bit_count(bits)).alias("hidden")
    )


def _count_shared(
    pairs: DataFrame, links: DataFrame, may_share: Column | None = None
) -> DataFrame:
    """Count each pair's shared users in ``links`` by looking up the smaller business's users.

    ``may_share`` is a pre-filter: users who fail it cannot be shared and are not looked up.
    """
    links_by_side = {
        side: links.select(USER, F.col("business").alias(side)) for side in _PAIR
    }
    probes = pairs.join(links_by_side["small"], "small")
    if may_share is not None:
        probes = probes.filter(may_share)
    return (
        probes.join(links_by_side["large"], [USER, "large"], "semi")
        .groupBy(_PAIR)
        .agg(F.count("*").alias("n_shared"))
    )


def _jaccard(overlap_col: str, left: str, right: str) -> Column:
    return F.col(overlap_col) / (
        F.col(left)["size"] + F.col(right)["size"] - F.col(overlap_col)
    )
