import math

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import top_k_search
from starsift.llm.top_k_search import quantise, top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns
from tests.samples import frame

VECTORS_SCHEMA = "vec_id long, vector array<long>"
INT64_MAX = (1 << 63) - 1


def brute_force_top_k(queries, items, k):
    for query_id, query in queries:
        products = ((sum(map(int.__mul__, query, item)), id_) for id_, item in items)
        scored = sorted(
            (-max(min(p, INT64_MAX), ~INT64_MAX), n)
            for p, n in products
            if n != query_id
        )
        for rank, (neg_score, item_id) in enumerate(scored[:k], 1):
            yield query_id, rank, item_id, -neg_score


def random_vectors(n_vectors, dim, norm_sigma):
    rng = np.random.default_rng(dim)
    values = rng.normal(size=(n_vectors, dim))
    values *= 40 / np.linalg.norm(values, axis=1, keepdims=True)
    values *= rng.lognormal(0, norm_sigma, (n_vectors, 1))
    return list(enumerate(values.astype(int).tolist()))


@pytest.mark.parametrize(("width", "spread"), [(3, 0.0), (16, 1.0)])
def test_matches_brute_force_across_shards_and_blocks(
    spark, as_if_large, width, spread
):
    items = random_vectors(3000, width, spread)
    items += [(3000 + i, items[0][1]) for i in range(1500)]
    queries = items[::60]
    input_dfs = frame(spark, VECTORS_SCHEMA, queries), frame(
        spark, VECTORS_SCHEMA, items
    )
    result_df = top_inner_products(*input_dfs, k=7, shard_rows=1200, block_rows=30)
    assert_same_rows(result_df, brute_force_top_k(queries, items, 7))


def test_norm_and_coordinate_pruning_skip_most_inner_products(monkeypatch):
    def to_arrow_table(rows):
        records = [
            {"id": n, "vector": vector, "length": math.hypot(*vector)}
            for n, vector in rows
        ]
        return pa.Table.from_pylist(records)

    def make_spy(prune, pass_rates):
        def spy(*args):
            pass_rates.append((candidate_mask := prune(*args)).mean())
            return candidate_mask

        return spy

    rates_by_pruner = {"_by_length": [], "_by_coordinates": []}
    for name, rates in rates_by_pruner.items():
        monkeypatch.setattr(
            top_k_search, name, make_spy(getattr(top_k_search, name), rates)
        )
    monkeypatch.setattr(top_k_search, "BUCKET_ROWS", 100)
    items = random_vectors(5000, 5, 0.2)
    lower_bounds = np.full(50, ~INT64_MAX)
    actual = top_k_search.search(
        to_arrow_table(items[:50]), to_arrow_table(items), lower_bounds, 5
    )
    top_k = brute_force_top_k(items[:50], items, 5)
    expected = [(query, item, score) for query, _, item, score in top_k]
    assert list(zip(*actual, strict=True)) == expected
    assert all(
        0 < len(rates) < 25 and np.median(rates) < 0.2
        for rates in rates_by_pruner.values()
    )


def test_handles_nulls_duplicates_ragged_vectors_and_overflow(spark):
    valid_rows = [
        (0, [0, 0]),
        (1, [1, -2]),
        (1, [1, -2]),
        (2, [3]),
        (3, []),
        (4, [-1, -1, 7]),
    ]
    valid_rows += [
        (5, [INT64_MAX, 5]),
        (6, [~INT64_MAX, 1]),
        (7, [1 << 31, 1]),
        (8, [1 << 31, 2]),
    ]
    df = frame(
        spark, VECTORS_SCHEMA, [*valid_rows, (None, [9, 9]), (9, None), (10, [1, None])]
    )
    df = with_clashing_columns(df)
    for k in (2, 20):
        assert_same_rows(
            top_inner_products(df, df, k), brute_force_top_k(valid_rows, valid_rows, k)
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    single_row_df = frame(spark, VECTORS_SCHEMA, [(1, [1])])
    for input_dfs in [
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        assert top_inner_products(*input_dfs, 3).collect() == []


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], None, [1.0, None], [math.nan], [-math.inf], []]
    df = frame(spark, "embedding array<float>", zip(vectors)).select(
        quantise("embedding", 64)
    )
    assert [vector for (vector,) in df.collect()] == [
        [32, -1, 0],
        None,
        None,
        None,
        None,
        [],
    ]
