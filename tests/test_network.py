import random

import numpy as np
import pytest

from starsift.operators import graph, similarity, skew
from starsift.plans import network
from starsift.workspace import checkpoint
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import links_frame


def make_chain_links(length, prefix=""):
    return [
        (f"{prefix}{n:04}", f"{prefix}{n + step:04}")
        for n in range(length)
        for step in (0, 1)
    ]


def make_links_with_bots(seed, coverages, n_businesses=70):
    """Generate links for regular users and for bots that each review a given share of businesses."""
    rng = random.Random(seed)
    businesses = [f"b{i}" for i in range(n_businesses)]
    user_links = [
        (f"u{rng.randrange(60)}", rng.choice(businesses + businesses[:3] * 9))
        for _ in range(190)
    ]
    bot_links = [
        (f"bot{i}", business)
        for i, coverage in enumerate(coverages)
        for business in businesses
        if rng.random() < coverage
    ]
    return (
        user_links
        + bot_links
        + [(None, "b1"), ("u1", None), ("", ""), ("u1", ""), ("", "b1")]
    )


@pytest.fixture(params=["whole nodes", "split nodes"])
def either_layout(request, monkeypatch):
    if request.param == "split nodes":
        monkeypatch.setattr(skew, "HOT_ROWS", 20)


def test_pagerank(spark, odd_folder, either_layout):
    expected = brute_force.pagerank(brute_force.links(odd_folder))
    assert_same_rows(network.business_pagerank(spark, odd_folder), expected)


def test_pagerank_with_odd_iteration_count(spark):
    pairs = make_links_with_bots(1, [])
    ranked = graph.business_pagerank(links_frame(spark, pairs), iterations=3)
    assert_same_rows(ranked, brute_force.pagerank(pairs, 3))


def test_pagerank_recovers_from_cache_eviction(spark, monkeypatch):
    def checkpoint_and_evict_cache(df):
        checkpointed = checkpoint(df)
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        evicted.extend(rdd.unpersist(True) for rdd in cached_rdds)
        return checkpointed

    evicted, pairs = [], make_links_with_bots(1, [])
    monkeypatch.setattr(graph, "checkpoint", checkpoint_and_evict_cache)
    ranked = graph.business_pagerank(links_frame(spark, pairs), iterations=7)
    assert evicted
    assert_same_rows(ranked, brute_force.pagerank(pairs, 7))


def test_dense_core(spark, small_folder, either_layout):
    expected = brute_force.core(brute_force.links(small_folder), 5)
    assert expected
    assert_same_rows(network.dense_review_core(spark, small_folder), expected)


def test_k_core_prunes_entire_dangling_chain(spark):
    cycle = [*make_chain_links(3), ("0000", "0003")]
    pairs = (
        cycle + make_chain_links(14, "tail") + [("tail0000", "0001"), (None, "0001")]
    )
    assert_same_rows(
        graph.k_core(links_frame(spark, pairs), 2), brute_force.core(cycle, 2)
    )
    assert graph.k_core(links_frame(spark, pairs), 3).isEmpty()


def test_k_core_peeling_writes_only_changed_nodes(spark, monkeypatch):
    def spy_peel(*args):
        changed, dropped = original_peel(*args)
        n_written.append(changed.n_rows)
        return changed, dropped

    n_written = []
    original_peel = graph._peel
    cycle = [*make_chain_links(500), ("0000", "0500")]
    monkeypatch.setattr(graph, "_peel", spy_peel)
    core = graph.k_core(links_frame(spark, [*cycle, ("t", "0001"), ("t", "end")]), 2)
    assert core.count() == 1000 and n_written == [2, 1]


def test_connected_components(spark, medium_folder):
    expected = brute_force.components(brute_force.links(medium_folder))
    assert_same_rows(network.review_graph_components(spark, medium_folder), expected)


def test_size_estimates_do_not_compound_across_contraction_steps(spark):
    steps = graph._contract_graph(spark.range(40).selectExpr("id", "id + 1 AS next"))
    plans = [step_df._jdf.queryExecution().optimizedPlan() for step_df in steps]
    assert len(plans) > 2
    assert max(plan.stats().sizeInBytes().bit_length() for plan in plans) < 30


def test_connected_components_with_long_chains_hubs_and_colliding_ids(
    spark, as_if_large
):
    pairs = (
        make_chain_links(600)
        + make_chain_links(40, "x")
        + make_links_with_bots(2, [0.5])
        + [("p", "q"), ("q", "p")]
    )
    actual = graph.connected_components(links_frame(spark, pairs))
    assert_same_rows(actual, brute_force.components(pairs))


@pytest.mark.parametrize(
    ("coverages", "k", "short_list"),
    [
        ([1.0], 10, 12),
        ([1.0, 1.0, 1.0], 2, 12),
        ([0.9, 0.5, 0.5, 0.4, 0.3], 3, 12),
        ([0.6], 1, 1),
    ],
    ids=["one bot", "identical bots", "different bots", "every list long"],
)
def test_similar_businesses_are_exact_with_high_degree_users(
    spark, coverages, k, short_list
):
    pairs = make_links_with_bots(3, coverages)
    actual = similarity.similar_businesses(
        links_frame(spark, pairs), k, short_list=short_list
    )
    assert_same_rows(actual, brute_force.most_similar(pairs, k))


def test_users_linked_to_all_businesses_do_not_cause_pair_explosion(spark):
    businesses = [f"b{i:05}" for i in range(20_000)]
    reviews = links_frame(
        spark,
        [
            (user, business)
            for business in businesses
            for user in ("x", "y", business * 2)
        ],
    )
    actual = similarity.similar_businesses(reviews, k=2).filter(
        "business_id = 'b12345'"
    )
    assert_same_rows(
        actual, [("b12345", 1, "b00000", 2, 0.5), ("b12345", 2, "b00001", 2, 0.5)]
    )


def test_similar_businesses_prune_candidates_and_rank_without_string_ids(
    spark, monkeypatch
):
    def spy_count_shared(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_count(candidates, *args)

    def spy_top_k(df, *args):
        schemas.append(df.schema.simpleString())
        return original_top_k(df, *args)

    candidate_counts = []
    schemas = []
    original_count = similarity._count_shared
    original_top_k = similarity.top_k_per_group
    monkeypatch.setattr(similarity, "_count_shared", spy_count_shared)
    monkeypatch.setattr(similarity, "top_k_per_group", spy_top_k)
    # Businesses 2n and 2n + 1 share all three users; any other pair shares only x and y.
    pairs = [
        (user, f"b{business}")
        for business in range(40)
        for user in ("x", "y", f"u{business // 2}")
    ]
    actual = similarity.similar_businesses(links_frame(spark, pairs), k=1, short_list=2)
    assert_same_rows(actual, brute_force.most_similar(pairs, 1))
    assert sum(candidate_counts) == 20
    assert schemas and not any("string" in schema for schema in schemas)


@pytest.mark.parametrize(
    ("min_shared", "short_list"), [(1, 4), (2, 4), (3, 4), (2, 128)]
)
def test_similar_businesses_with_nulls_duplicates_ties_and_many_active_users(
    spark, as_if_large, min_shared, short_list
):
    rng = random.Random(5)
    businesses = ["", " b1", "B1", "é", "～", "𝐀", *(f"b{i}" for i in range(50))]
    pairs = [
        (f"u{n}", business)
        for n in range(150)
        for business in rng.sample(businesses, rng.randint(1, 9))
    ]
    pairs += [
        (user, business)
        for user in ("", "v", "w")
        for business in ("t", "t～", "t𝐀", "T", "té")
    ]
    pairs += pairs[::3] + [
        (None, "b1"),
        (None, "b2"),
        ("u1", None),
        ("u2", None),
        ("u1", "lone"),
    ]
    actual = similarity.similar_businesses(
        links_frame(spark, pairs), 3, min_shared, short_list
    )
    assert_same_rows(actual, brute_force.most_similar(pairs, 3, min_shared))


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similarity_join_finds_all_pairs_meeting_threshold(
    spark, as_if_large, threshold
):
    pairs = make_links_with_bots(4, [1.0, 0.8, 0.7])
    overlaps = brute_force.jaccard_pairs(pairs, min_users=3)
    expected = [row for row in overlaps if row[0] < row[1] and row[3] >= threshold]
    assert expected
    actual = similarity.find_similar_business_pairs(
        links_frame(spark, pairs), threshold
    )
    assert_same_rows(actual, expected)


def test_similarity_join_generates_few_candidates_when_all_users_have_high_degree(
    spark, monkeypatch
):
    def spy_join_in_blocks(*args):
        joined = skew.join_in_blocks(*args)
        candidate_counts.append(joined.filter("small < large").count())
        return joined

    rng, candidate_counts = random.Random(8), []
    users_by_business = [rng.sample(range(100), 6) for _ in range(3000)]
    pairs = [
        (f"u{user}", f"b{business:04}")
        for business, users in enumerate(users_by_business)
        for user in users
    ]
    incidence = np.zeros((3000, 100))
    np.put_along_axis(incidence, np.array(users_by_business), 1, axis=1)
    shared_counts = np.triu(incidence @ incidence.T, 1)
    expected = [
        (f"b{a:04}", f"b{b:04}", int(shared_counts[a, b]))
        for a, b in np.argwhere(shared_counts >= 4)
    ]
    monkeypatch.setattr(similarity, "join_in_blocks", spy_join_in_blocks)
    actual = similarity.find_similar_business_pairs(links_frame(spark, pairs))
    assert_same_rows(actual.drop("similarity"), expected)
    assert candidate_counts[0] < shared_counts.sum() / 100


def test_similarity_join_with_varying_set_sizes(spark):
    rng, pairs = random.Random(9), []
    for size in (2, 3, 5, 9, 11, 23, 50, 120):
        user_pool = rng.sample(range(200), size * 3 // 2)
        for i in range(12):
            users = rng.sample(user_pool, rng.randint(size // 2, len(user_pool)))
            pairs += [(f"u{user}", f"b{size}-{i}") for user in users]
    overlaps = brute_force.jaccard_pairs(pairs, min_users=1)
    expected = [row for row in overlaps if row[0] < row[1] and row[3] >= 0.5]
    assert_same_rows(
        similarity.find_similar_business_pairs(links_frame(spark, pairs), 0.5, 1),
        expected,
    )
