"""Compare catalog queries with their reference SQL on regular, edge-case and empty tables."""

import pytest

from starsift.operators import skew, stopwords
from starsift.plans.catalog import QUERIES, get_reference_sql
from tests.comparing import assert_matches_sql

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, small_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, small_folder), small_folder, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_cluster_plans(
    spark, odd_folder, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), odd_folder, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in WITH_SQL if "stopword_lines" in get_reference_sql(name)]
)
def test_matches_sql_with_too_many_stopwords_to_inline(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(stopwords, "MAX_INLINE_WORDS", 2)
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), odd_folder, get_reference_sql(name)
    )


def test_business_keywords_match_sql_with_hot_keys(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(skew, "HOT_BYTES", 400)
    name = "business_keywords"
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), odd_folder, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_folder, name):
    result = QUERIES[name](spark, empty_folder)
    if get_reference_sql(name):
        assert_matches_sql(result, empty_folder, get_reference_sql(name))
    elif name == "partition_default":
        assert {row.n_items for row in result.collect()} <= {0}
    else:
        assert result.collect() == []
