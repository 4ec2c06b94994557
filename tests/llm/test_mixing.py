from collections import Counter

import pytest

from starsift.llm.mixing import assign_round_robin_weights, mix, plan_mix
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_passed_through, with_clashing_columns
from tests.samples import frame

DOCS_SCHEMA = "doc_id long, source string, text string"


def weights_frame(spark, weights):
    return frame(spark, "source string, weight double", weights.items())


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(
    spark, rng, as_if_large
):
    # With a 10,000-word budget, source a is capped first; b only after receiving part of a's excess.
    sizes, weights = {"a": 200, "b": 1000, "c": 3000, "d": 5800}, {
        "a": 5,
        "b": 2,
        "c": 2,
        "d": 1,
    }
    targets = {"a": 600, "b": 3000, "c": 6400 * 2 / 3, "d": 6400 / 3}
    rows = []
    for source, remaining in sizes.items():
        while remaining:
            size = min(remaining, rng.randint(1, 60))
            rows.append((len(rows), source, "word " * size))
            remaining -= size
    docs, weights = frame(spark, DOCS_SCHEMA, rows), weights_frame(spark, weights)
    plan_rows = plan_mix(docs, weights).collect()
    sampled_sizes = Counter()
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.repetitions - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.repetitions * row.size
    assert sampled_sizes == pytest.approx(targets, abs=3)

    repetitions = Counter({row.doc_id: row.repetitions for row in plan_rows})
    assert (
        Counter(row.doc_id for row in mix(docs.repartition(5), weights).collect())
        == repetitions
    )
    assert (
        Counter(row.doc_id for row in mix(docs, weights, seed=1).collect())
        != repetitions
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = frame(
        spark,
        DOCS_SCHEMA,
        [(1, source, "") for source in ("b", None, "𝐀", "～", "B", "b")],
    )
    expected = [("B", 5.0), ("b", 2.0), ("～", 1.0), ("𝐀", 5.0), (None, 2.0)]
    assert_same_rows(assign_round_robin_weights(docs, (5, 2, 1)), expected)


def test_edge_cases_when_all_sources_are_capped(spark):
    rows = [
        (None, None, "x y"),
        (1, "a", "z " * 100_000),
        (2, "a", None),
        (3, "blank", ""),
    ]
    rows += [(4, "b", "twice"), (4, "b", "twice"), (5, "unweighted", "left out")]
    weights = weights_frame(spark, {None: 1, "a": 1, "b": 1, "blank": 1, "absent": 9})
    docs = with_clashing_columns(frame(spark, DOCS_SCHEMA, rows))
    result = plan_mix(docs, weights, total_share=10, max_epochs=2)
    expected = [
        (None, 2, 2, 4.0, 2),
        (1, 100_000, 100_000, 2e5, 2),
        (2, 0, 100_000, 2e5, 2),
    ]
    expected += [
        (3, 0, 0, 0.0, 0),
        (4, 1, 2, 4.0, 2),
        (4, 1, 2, 4.0, 2),
        (5, 2, 2, 0.0, 0),
    ]
    assert_same_rows(
        result["doc_id", "size", "source_size", "target", "repetitions"], expected
    )
    assert_passed_through(result, "size")


def test_empty_input(spark):
    docs = frame(spark, DOCS_SCHEMA, [])
    assert plan_mix(docs, assign_round_robin_weights(docs, (1,))).collect() == []
