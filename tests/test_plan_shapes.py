"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from starsift.operators import categories, reviews, skew, words
from starsift.operators.links import (
    BUSINESS,
    OTHER_SIDE,
    USER,
    BipartiteGraph,
    compute_degrees,
    build_review_edges,
)
from starsift.operators.partitioning import partition_by_first_char, partition_sizes
from starsift.operators.skew import join_skewed
from starsift.sources.exports import read_reviews
from starsift.sources.tables import Tables
from starsift.streaming.thinning import limit_per_key_in_batch
from tests.comparing import executed_plan


@pytest.fixture
def tables(spark, small_folder, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Tables(spark, small_folder)


@pytest.fixture
def skewed(spark, as_if_large, configure):
    """Return links where one business has a third of the rows, lowering AQE thresholds to match."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    business = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(0, 240_000, 1, 8).select(
        F.col("id").cast("string").alias(USER), business.cast("string").alias(BUSINESS)
    )


def test_year_filter_is_pushed_down_to_scan(tables):
    plan = executed_plan(reviews.count_reviews_in_year(tables.reviews, 2017))
    assert (
        "StringStartsWith(date,2017)" in plan
        and "ReadSchema: struct<date:string>" in plan
    )


def test_category_ranking_prunes_columns_and_avoids_global_sort(tables):
    plan = executed_plan(
        categories.top_categories(tables.reviews, tables.businesses, 10)
    )
    assert "struct<business_id:string,stars:double>" in plan
    assert "struct<business_id:string,categories:string>" in plan
    assert (
        "TakeOrderedAndProject" in plan and plan.count("Exchange hashpartitioning") == 2
    )


def test_word_counts_use_one_shuffle_and_no_python_udf(tables, as_if_large):
    plan = executed_plan(words.word_counts(tables.reviews, tables.stopwords))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_window_group_limit_is_applied_before_shuffle(tables):
    plan = executed_plan(
        categories.top_categories_per_city(tables.reviews, tables.businesses, 10)
    )
    assert "row_number(), 10, Partial" in plan


def test_valid_line_is_parsed_once(tables):
    plan = executed_plan(
        read_reviews(tables.spark, tables.path("review_lines"), strict=False)
    )
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(values_\w+,ArrayType\(StructType", plan
            )
        )
        == 1
    )


def test_strict_reader_codegen_stays_below_jit_method_size_limit(
    tables, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    read_reviews(tables.spark, tables.path("review_lines")).explain("codegen")
    method_sizes = re.findall("maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_count_after_custom_partitioning_avoids_second_shuffle(tables):
    partitioned = partition_by_first_char(
        tables.reviews.filter("business_id <> ''"), BUSINESS, 12
    )
    assert (
        executed_plan(partitioned.groupBy("partition_id", BUSINESS).count()).count(
            "Exchange"
        )
        == 1
    )


def test_join_to_aggregate_splits_hot_key(skewed):
    joined = join_skewed(skewed, compute_degrees(skewed, BUSINESS), BUSINESS)
    assert "skew=true" in executed_plan(joined.agg(F.max(USER), F.max("n_links")))


def test_category_join_splits_hot_key(spark, skewed):
    businesses = spark.range(5000).selectExpr(
        "string(id) AS business_id", "'A,B' AS categories"
    )
    joined = categories.join_categories(skewed, businesses)
    assert "skew=true" in executed_plan(joined.groupBy("category").agg(F.max(USER)))


def test_category_ranking_uses_skew_join_for_heavily_duplicated_business(spark, skewed):
    ratings = spark.range(5000).selectExpr("string(id) AS business_id", "4.0d AS stars")
    businesses = skewed.withColumnRenamed(USER, "categories")
    assert "skew=true" in executed_plan(
        categories.top_categories(ratings, businesses, 3)
    )


def test_each_message_passing_step_adds_one_shuffle(tables):
    with BipartiteGraph(build_review_edges(tables.reviews)) as graph:
        nodes, shuffle_counts = compute_degrees(graph.links, USER), []
        for side in (USER, BUSINESS, USER, BUSINESS):
            nodes = compute_degrees(
                graph.send(nodes.select(side), side), OTHER_SIDE[side]
            )
            shuffle_counts.append(executed_plan(nodes).count("Exchange"))
    assert shuffle_counts == [2, 3, 4, 5]


def test_hot_business_links_are_spread_across_partitions(skewed):
    with BipartiteGraph(skewed) as graph:
        messages = graph.send(compute_degrees(skewed, BUSINESS), BUSINESS)
        sizes = [row.n_items for row in partition_sizes(messages).collect()]
    assert sum(sizes) == 240_000 and max(sizes) < 240_000 / 8


def test_all_hot_businesses_are_split_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    links = spark.range(2500 * 40).selectExpr(
        "string(id) user_id", "string(id % 2500) business_id"
    )
    with BipartiteGraph(links) as graph:
        messages = graph.send(compute_degrees(links, BUSINESS), BUSINESS)
        business_partitions = messages.select(
            BUSINESS, F.spark_partition_id()
        ).distinct()
        assert (
            compute_degrees(business_partitions, BUSINESS).filter("n_links > 1").count()
            == 2500
        )


def test_block_join_spreads_hot_key_across_tasks(spark):
    sides = (
        spark.range(2000).selectExpr("id div 1990 AS key", f"id {name}")
        for name in "ab"
    )
    sizes = [
        row.n_items
        for row in partition_sizes(skew.join_in_blocks(*sides, "key")).collect()
    ]
    assert sum(sizes) == 1990**2 + 10**2 and max(sizes) < sum(sizes) / 2


def test_limit_per_key_does_not_send_text_to_python_udf(spark):
    df = spark.range(0, 30, 1, 1).selectExpr(
        "nullif(id % 3, 0) key", "-id time", "hex(id) text"
    )
    limited = limit_per_key_in_batch(df, "key", 2, "time")
    (udf_node,) = re.findall("ArrowEvalPython.*", plan := executed_plan(limited))
    assert "hex(" in plan and "hex(" not in udf_node and "text" not in udf_node
    assert sorted(-row.time for row in limited.collect()) == list(range(24, 30))


def test_yearly_counts_scan_reviews_once(tables):
    assert (
        executed_plan(reviews.reviews_per_year(tables.reviews)).count("FileScan") == 1
    )
