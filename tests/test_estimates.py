"""Check that approximate aggregations match exact results within their stated error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.jobs.extracts import store_user_summaries
from starsift.operators import sketches
from starsift.plans import estimates
from tests import brute_force
from tests.samples import read_rows


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(result_df, exact_counts):
    n_total = exact_counts.total()
    reported = {
        item: (estimate, total) for item, estimate, total in result_df.collect()
    }
    assert {item for item, n in exact_counts.items() if n >= 0.005 * n_total} <= set(
        reported
    )
    for item, (estimate, total) in reported.items():
        assert total == n_total and exact_counts[item] >= 0.004 * n_total
        assert estimate == pytest.approx(exact_counts[item], abs=0.001 * n_total)


def test_distinct_users(spark, folder):
    users_by_year = defaultdict(list)
    for review in read_rows(folder, "reviews"):
        users_by_year[brute_force.year(review)].append(review["user_id"])
    del users_by_year[None]
    rows = sorted(estimates.approx_distinct_users(spark, folder).collect())
    cumulative_users = set()
    assert [row.review_year for row in rows] == sorted(users_by_year)
    for year, n_reviews, yearly_estimate, cumulative_estimate in rows:
        cumulative_users.update(users_by_year[year])
        assert n_reviews == len(users_by_year[year])
        assert yearly_estimate == pytest.approx(len(set(users_by_year[year])), rel=0.03)
        assert cumulative_estimate == pytest.approx(len(cumulative_users), rel=0.03)


def test_estimates_users_for_selected_years_from_compact_stored_sketches(
    spark, tmp_path
):
    year_offset = F.col("id") % 3
    reviews_df = spark.range(300_000).select(
        (F.floor(F.col("id") / 3) + 25_000 * year_offset)
        .cast("string")
        .alias("user_id"),
        (2010 + year_offset).cast("string").alias("date"),
    )
    store_user_summaries(reviews_df, str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path))
    assert all(len(row.users) < 17_000 for row in sketches_df.collect())
    assert sketches.estimate_users(sketches_df, [2010, 2012]).first()[
        0
    ] == pytest.approx(150_000, 0.03)


def test_category_reach(spark, folder):
    categories = brute_force.categories(folder)
    users = defaultdict(list)
    for review in read_rows(folder, "reviews"):
        if review["user_id"] is not None and brute_force.year(review) is not None:
            for category in categories[review["business_id"]]:
                users[category, brute_force.year(review)].append(review["user_id"])
    rows = estimates.approx_category_reach(spark, folder).collect()
    assert len(rows) == len(users)
    for category, year, n_reviews, estimate in rows:
        assert n_reviews == len(users[category, year])
        assert estimate == pytest.approx(len(set(users[category, year])), rel=0.03)


def test_frequent_words(spark, folder):
    stopwords = brute_force.stopwords(folder)
    tokenised_texts = (
        brute_force.words(review["text"]) for review in read_rows(folder, "reviews")
    )
    exact_counts = Counter(
        word for words in tokenised_texts for word in words if word not in stopwords
    )
    assert_heavy_hitters(estimates.approx_frequent_words(spark, folder), exact_counts)


def test_hot_businesses(spark, folder):
    exact_counts = Counter(
        business for _, business in brute_force.links(folder) if business is not None
    )
    assert_heavy_hitters(estimates.approx_hot_businesses(spark, folder), exact_counts)


def test_early_heavy_hitters_are_not_evicted_by_long_tail(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id < 1000, "hot")
        .when(row_id < 1799, "warm")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(0, 200_000, 1, 3).select(key.alias("key"))
    exact_counts = Counter({"hot": 1000, "warm": 799}) + Counter(
        map(str, range(1799, 200_000))
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitters(df, "key", "estimate"), exact_counts
    )


def test_length_quantiles(spark, folder):
    lengths_by_stars = defaultdict(list)
    for review in filter(brute_force.is_rated, read_rows(folder, "reviews")):
        lengths_by_stars[review["stars"]].append(len(brute_force.words(review["text"])))
    rows = estimates.approx_review_length_quantiles(spark, folder).collect()
    assert len(rows) == 5 * len(lengths_by_stars)
    for stars, percentile, n_reviews, estimate in rows:
        lengths = lengths_by_stars[stars]
        assert n_reviews == len(lengths) and estimate in lengths
        assert (
            sum(n < estimate for n in lengths) / len(lengths)
            <= percentile / 100 + 0.005
        )
        assert (
            sum(n <= estimate for n in lengths) / len(lengths)
            >= percentile / 100 - 0.005
        )
