import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.operators.ranking import rank_all, running_total, top_k_per_group
from tests.comparing import assert_same_rows
from tests.samples import frame

_rng = random.Random(3)
# One group contains most of the rows, so it spans multiple partitions.
ROWS = [
    (_rng.choice(["hot"] * 6 + ["a", "z", None]), n, _rng.randrange(5))
    for n in range(3000)
]


@pytest.fixture(params=["one slice", "many slices"])
def rows(request, spark):
    if request.param == "many slices":
        request.getfixturevalue("as_if_large")
    return frame(spark, "team string, id int, score int", ROWS)


def totals(value_fn, by_team):
    sums = Counter()
    for team, row_id, score in sorted(ROWS, key=lambda row: (-row[2], row[1])):
        group = team if by_team else "all"
        sums[group] += value_fn(score)
        yield team, row_id, score, sums[group]


def test_rank_all(rows):
    assert_same_rows(
        rank_all(rows, [F.desc("score"), "id"]), totals(lambda _: 1, False)
    )


def test_rank_within_groups(rows):
    assert_same_rows(
        rank_all(rows, [F.desc("score"), "id"], ["team"]), totals(lambda _: 1, True)
    )


def test_running_total_within_groups(rows):
    actual = running_total(
        rows, [F.desc("score"), "id"], F.col("score"), "sum", ["team"]
    )
    assert_same_rows(actual, totals(lambda score: score, True))


@pytest.mark.parametrize("k", [0, 3, 1500])
def test_top_k_per_group(rows, k):
    expected = [row for row in totals(lambda _: 1, True) if row[-1] <= k]
    assert_same_rows(
        top_k_per_group(rows, ["team"], [F.desc("score"), "id"], k), expected
    )
