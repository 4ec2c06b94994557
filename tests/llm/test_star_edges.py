"""Tests for clustering within predefined LSH buckets, using integers as shingles."""

import itertools

from pyspark.sql import functions as F

from starsift.llm import crowds, star_edges
from starsift.scratch import ScratchSpace
from tests.llm.corpus import cluster_similar_sets
from tests.samples import frame

SIMILARITY = 0.75


def link_buckets(spark, sets, n_buckets=1):
    """Return each set's cluster root and the number of pairs compared with prefiltering disabled."""
    shingles_df = frame(
        spark, "node long, shingles array<long>", enumerate(map(sorted, sets))
    )
    comparison_counts = []

    def verify_pairs(pairs):
        comparison_counts.append(pairs.n_rows)
        overlap = F.size(F.array_intersect("shingles", "of_hub"))
        joined_df = pairs.rows.join(shingles_df, "node").join(
            shingles_df.toDF("hub", "of_hub"), "hub"
        )
        is_similar = overlap >= SIMILARITY * F.size(F.array_union("shingles", "of_hub"))
        return joined_df.filter(is_similar).select("hub", "node")

    with ScratchSpace(spark, "test") as scratch:
        bands = F.array(F.col("node") % n_buckets)
        members = star_edges.find_candidate_buckets(
            scratch, shingles_df.withColumn("bands", bands)
        )
        similarity_check = star_edges.SimilarityCheck(
            SIMILARITY,
            sketches=scratch.save(shingles_df.selectExpr("node", "0 AS sketch")),
            plausible=F.lit(True),
            confirm=verify_pairs,
            shingle_sets=lambda nodes: shingles_df.join(nodes.rows, "node"),
        )
        roots = dict(
            star_edges.cluster_with_star_edges(
                scratch, members, similarity_check
            ).rows.collect()
        )
    return [roots.get(node, node) for node in range(len(sets))], sum(comparison_counts)


def test_exact_duplicates_need_one_comparison_each(spark):
    assert link_buckets(spark, [{1, 2, 3}] * 5000) == ([0] * 5000, 4999)


def test_clusters_similar_members_that_do_not_match_hub(spark):
    roots, _ = link_buckets(spark, [{min(node, 150 - node)} for node in range(100)])
    assert roots == [min(node, 150 - node) for node in range(100)]


def test_shared_passage_needs_few_comparisons_per_member(spark, rng):
    unique_shingles = itertools.count(1000)
    passage = set(range(60))
    sets = [
        passage.union(itertools.islice(unique_shingles, rng.randint(1, 80)))
        for _ in range(1200)
    ]
    sets += [shingles | {next(unique_shingles)} for shingles in sets[:100]]
    rng.shuffle(sets)
    roots, n_comparisons = link_buckets(spark, sets)
    assert roots == cluster_similar_sets(sets, SIMILARITY)
    assert n_comparisons < 10 * len(sets)


def test_rare_shingles_link_members_across_oversized_buckets_for_small_input(spark):
    unique_shingles = itertools.count(1000)
    passage = set(range(20))
    sets = [passage.union(itertools.islice(unique_shingles, 20)) for _ in range(199)]
    sets.append(sets[-1] | {next(unique_shingles)})
    assert link_buckets(spark, sets, n_buckets=2)[0] == [*range(199), 198]


def test_candidate_pruning_preserves_clusters_near_threshold(spark, rng, as_if_large):
    common, rare = range(40), range(50, 150)
    sets = [
        {*rng.sample(common, rng.randint(28, 40)), *rng.sample(rare, rng.randrange(18))}
        for _ in range(400)
    ]
    expected = cluster_similar_sets(sets, SIMILARITY)
    assert 50 < len(set(expected)) < 350
    assert link_buckets(spark, sets)[0] == expected


def test_indexes_only_edited_shingles_of_near_duplicates(spark, rng, monkeypatch):
    posting_counts = []
    original_top_k = crowds.top_k_per_group

    def count_and_take_top_k(df, groups, order, k):
        if groups == ["shingle"]:
            posting_counts.append(df.count())
        return original_top_k(df, groups, order, k)

    monkeypatch.setattr(crowds, "top_k_per_group", count_and_take_top_k)
    unique_shingles = itertools.count(1000)
    edit_counts = rng.choices([5, 10, 15, 60], [3, 3, 3, 1], k=200)
    sets = [
        {*rng.sample(range(300), 300 - n), *itertools.islice(unique_shingles, n)}
        for n in edit_counts
    ]
    assert link_buckets(spark, sets)[0] == cluster_similar_sets(sets, SIMILARITY)
    assert 0 < sum(posting_counts) < 2 * sum(edit_counts)


def test_common_shingles_of_one_bucket_are_not_treated_as_rare_in_another(spark):
    unique_shingles = itertools.count(1000)
    passage_a = set(range(20))
    passage_b = set(range(20, 40))
    passages = [passage_a] * 70 + [passage_b] * 100
    sets = [passage_a | passage_b] * 2 + [
        passage.union(itertools.islice(unique_shingles, 40)) for passage in passages
    ]
    member_rows = [(0, node, 72, False) for node in range(72)]
    member_rows += [(1, node, 101, False) for node in [0, *range(72, 172)]]
    members = frame(
        spark, "bucket long, node long, crowd long, is_hub boolean", member_rows
    )
    shingles_df = frame(
        spark, "node long, shingles array<long>", enumerate(map(sorted, sets))
    )
    with ScratchSpace(spark, "test") as scratch:
        remaining = crowds.split_oversized_buckets(
            scratch, members, shingles_df, SIMILARITY
        ).filter("bucket = 0")
        assert sorted(remaining.select("node", "size", "reach").collect()) == [
            (0, 40, 53),
            (1, 40, 53),
        ]
