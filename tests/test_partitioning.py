from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starsift.operators import partitioning
from starsift.operators.busy import busy_business_report
from starsift.plans.partitioning import partition_default
from tests.comparing import assert_same_rows
from tests.samples import frame, read_rows

LAYOUTS = {"first_char": [0, 4, 3, 1, 1, 0], "first_last": [1, 0, 5, 0, 1, 2]}


@pytest.mark.parametrize("rule", LAYOUTS)
def test_rows_are_shuffled_to_assigned_partitions(reviews, rule):
    partitioned = partitioning.partition_by_rule(reviews, "business_id", rule, 6)
    assert partitioning.partition_count(partitioned) == 6
    assert_same_rows(
        partitioning.partition_sizes(partitioned), enumerate(LAYOUTS[rule])
    )
    assert partitioned.filter(F.col("partition_id") != F.spark_partition_id()).isEmpty()


@pytest.mark.parametrize("rule", LAYOUTS)
def test_preaggregation_preserves_reported_partition_sizes(reviews, rule):
    report = busy_business_report(reviews, 1, rule, 6)
    assert_same_rows(report.sizes, enumerate(LAYOUTS[rule]))
    assert_same_rows(report.businesses, [("a1", 4), ("z9", 2)])


def test_default_strategy_reports_input_partitions(reviews):
    partitioned = partitioning.partition_by_first_char(reviews, "business_id", 6)
    report = busy_business_report(partitioned, 1, "default", 99)
    assert_same_rows(report.sizes, enumerate(LAYOUTS["first_char"]))
    assert_same_rows(report.businesses, [("a1", 4), ("z9", 2)])


def test_scan_partition_sizes_sum_to_review_count(spark, odd_folder):
    sizes = [row.n_items for row in partition_default(spark, odd_folder).collect()]
    assert len(sizes) > 1 and sum(sizes) == len(read_rows(odd_folder, "reviews"))


@pytest.mark.parametrize("key", ["", None])
def test_rejects_null_or_empty_partition_key(spark, key):
    df = frame(spark, "key string", [("a",), (key,)])
    with pytest.raises(PySparkException, match="null or empty"):
        partitioning.partition_by_first_last(df, "key", 3).collect()


@pytest.mark.parametrize(
    "layout", [("custom", 3), ("first_char", 0), ("first_last", None)]
)
def test_rejects_invalid_partitioning_options(reviews, layout):
    with pytest.raises(ValueError):
        busy_business_report(reviews, 1, *layout)


@pytest.mark.parametrize(
    "counts",
    [
        [900, 300, 280] + [1 + n % 9 for n in range(300)],
        [1000 // n for n in range(1, 200)],
        [10] * 13,
        [10] * 12,
        [7, 3],
        [5],
    ],
    ids=["giants", "long tail", "one too many", "exact fit", "two", "one"],
)
def test_balanced_partition_plan(spark, as_if_large, counts):
    keys = [(f"b{i}",) for i, count in enumerate(counts) for _ in range(count)]
    plan, reordered_plan = (
        partitioning.balanced_partition_plan(
            frame(spark, "business_id string", rows), 12
        )
        for rows in (keys + [(None,)], reversed(keys))
    )
    assert_same_rows(reordered_plan, plan.collect())
    sizes_by_partition = defaultdict(list)
    for row in plan.collect():
        sizes_by_partition[row.partition_id].append(row.n_reviews)
    assert sorted(n for sizes in sizes_by_partition.values() for n in sizes) == sorted(
        counts
    )
    assert set(sizes_by_partition) == set(range(min(12, len(counts))))
    assert all(
        sum(sizes) - min(sizes) <= sum(counts) / 12
        for sizes in sizes_by_partition.values()
    )
