"""Tests for catalog queries on small synthetic datasets with hand-calculated expected results."""

import json
import math

import pytest

from starsift.plans.catalog import QUERIES
from tests.comparing import assert_same_rows
from tests.samples import write_tables

# There are no reviews in 2017. The first row is duplicated, and business z is not in LISTINGS.
REVIEWS = [
    ("u", "a", 5.0, "2015-01-01", "Tea tea"),
    ("u", "a", 5.0, "2015-01-01", "Tea tea"),
    ("v", "b", 2.0, "2015-06-01", "the cake"),
    ("v", "a", 1.0, "2016-01-01", "cake CAKE jam"),
    (None, "b", 4.0, "2016-02-30", "bun, the tea"),
    ("u", "b", 3.0, "2018", "jam"),
    ("U", "z", 3.0, "2018-05-05", None),
    ("w", "c", math.nan, "soon", "so"),
    ("u", None, None, None, "pie"),
]
# Business a has two listings, and business b has a duplicate category.
LISTINGS = [
    ("a", "Tea, Food"),
    ("a", "Food"),
    ("b", "Food,Bar ,Bar"),
    ("c", ""),
    ("d", "Spa,Bar"),
]
NEWER_LISTINGS = [("a", "Bar"), ("z", "Zoo"), ("b", "Food"), ("b", 7)]

EXPECTED = {
    "reviews_per_year": [
        ("2015", 3, 2, 2, 4.0),
        ("2016", 2, 2, 2, 2.5),
        ("2018", 2, 2, 2, 3.0),
        ("unknown", 2, 2, 1, None),
        ("all", 9, 5, 4, 23 / 7),
    ],
    "user_cohort_retention": [
        (2015, 2015, 2, 3, 1.0),
        (2015, 2016, 1, 1, 0.5),
        (2015, 2018, 1, 1, 0.5),
        (2018, 2018, 1, 1, 1.0),
    ],
    "review_concentration": [
        ("user", 1, 2, 2, 6 / 8),
        ("user", 2, 1, 1, 4 / 8),
        ("user", 4, 1, 0, 0.0),
        ("business", 1, 2, 2, 6 / 8),
        ("business", 3, 2, 0, 0.0),
    ],
    "join_coverage": [
        ("a", 3, 2, 2, "counted_again"),
        ("b", 3, 1, 1, "ok"),
        ("c", 1, 1, 0, "no_categories"),
        ("d", 0, 1, 1, "unreviewed"),
        ("z", 1, 0, 0, "unknown_business"),
        (None, 1, 0, 0, "unknown_business"),
    ],
    # With 12 partitions, b and z collide under both partitioners; with 200, a and z collide under
    # first_last. With 64, first_last maps single-character IDs to only two partitions.
    "partition_balance": [
        ("first_char", 12, 9, 0, 4, 6.0, 3),
        ("first_char", 64, 60, 0, 3, 24.0, 3),
        ("first_char", 200, 196, 0, 3, 75.0, 3),
        ("first_char", 1000, 996, 0, 3, 375.0, 3),
        ("first_last", 12, 9, 0, 4, 6.0, 3),
        ("first_last", 64, 62, 0, 4, 32.0, 3),
        ("first_last", 200, 197, 0, 4, 100.0, 3),
        ("first_last", 1000, 996, 0, 3, 375.0, 3),
    ],
    "category_ranking_by_year": [
        (2015, "Tea", 2, 5.0, 1, None),
        (2015, "Food", 5, 22 / 5, 2, None),
        (2015, "Bar", 2, 2.0, 3, None),
        (2016, "Bar", 2, 4.0, 1, 3),
        (2016, "Food", 3, 2.0, 2, 2),
        (2016, "Tea", 1, 1.0, 3, 1),
        (2018, "Bar", 2, 3.0, 1, None),
        (2018, "Food", 1, 3.0, 2, None),
    ],
    "category_ranking_shift": [
        ("Tea", 11 / 3, None, 1, None),
        ("Food", 31 / 9, 3.0, 2, 2),
        ("Bar", 3.0, 11 / 3, 3, 1),
        ("Zoo", None, 3.0, None, 3),
    ],
    "category_pair_ratings": [
        ("Food", "Tea", 1, 3, 11 / 3),
        ("Bar", "Food", 1, 3, 3.0),
        ("Bar", "Spa", 1, 0, None),
    ],
    "top_users_per_category": [
        ("Tea", 1, "u", 2, 0.5),
        ("Tea", 2, "v", 1, 0.5),
        ("Food", 1, "u", 3, 0.75),
        ("Food", 2, "v", 2, 1.0),
        ("Bar", 1, "u", 1, 0.25),
        ("Bar", 2, "v", 1, 0.5),
    ],
    "top_words_per_category": [
        (category, rank, *word_and_count)
        for category, word_counts in {
            "Tea": {"tea": 4, "cake": 2, "jam": 1},
            "Food": {"tea": 5, "cake": 3, "jam": 2, "bun": 1},
            "Bar": {"bun": 1, "cake": 1, "jam": 1, "tea": 1},
        }.items()
        for rank, word_and_count in enumerate(word_counts.items(), 1)
    ],
    "stopword_audit": [("the", 2, 2, 2 / 15), ("so", 1, 1, 1 / 15), ("Tea", 1, 0, 0.0)],
    "yearly_top_users_and_words": [
        (year, section, rank, *item_and_count)
        for (year, section), item_counts in {
            (2015, "users"): {"u": 2, "v": 1},
            (2015, "words"): {"tea": 4, "cake": 1},
            (2016, "users"): {None: 1, "v": 1},
            (2016, "words"): {"cake": 2, "bun": 1, "jam": 1, "tea": 1},
            (2018, "users"): {"U": 1, "u": 1},
            (2018, "words"): {"jam": 1},
        }.items()
        for rank, item_and_count in enumerate(item_counts.items(), 1)
    ],
    # Only businesses a and b have keywords, and "bun" is the only one they do not share.
    "business_keywords": [
        ("a", 1, "cake", 2, 2, 0.0),
        ("a", 2, "jam", 1, 2, 0.0),
        ("a", 3, "tea", 4, 2, 0.0),
        ("b", 1, "bun", 1, 1, math.log(2)),
        ("b", 2, "cake", 1, 2, 0.0),
        ("b", 3, "jam", 1, 2, 0.0),
        ("b", 4, "tea", 1, 2, 0.0),
    ],
}


def as_listings(pairs):
    return [
        {"business_id": business_id, "categories": categories}
        for business_id, categories in pairs
    ]


def write_example(data_dir, reviews, listings=LISTINGS):
    columns = ("user_id", "business_id", "stars", "date", "text")
    return write_tables(
        data_dir,
        reviews=[dict(zip(columns, review, strict=True)) for review in reviews],
        businesses=as_listings(listings),
        business_lines=list(map(json.dumps, as_listings(NEWER_LISTINGS))),
        stopword_lines=["the", "the\t", "so", "Tea"],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        QUERIES[name](spark, write_example(tmp_path, REVIEWS)), EXPECTED[name]
    )


def test_rising_words_normalizes_by_total_word_count_and_skips_year_after_gap(
    spark, tmp_path
):
    # The extra review brings the 2016 word count to six, compared with five in 2015.
    data_dir = write_example(tmp_path, [*REVIEWS, ("u", "a", 1.0, "2016", "tea")])
    expected = [
        (2016, 1, "bun", 1, 0, 2 * 5 / 6),
        (2016, 2, "jam", 1, 0, 2 * 5 / 6),
        (2016, 3, "cake", 2, 1, 3 / 2 * 5 / 6),
        (2016, 4, "tea", 2, 4, 3 / 5 * 5 / 6),
    ]
    assert_same_rows(QUERIES["rising_words"](spark, data_dir), expected)


def test_word_star_average_requires_over_ten_ratings_and_deduplicates_words_per_review(
    spark, tmp_path
):
    reviews = [("u", "a", 4.0, None, "the Jam jam bun")] * 10
    reviews += [("u", "a", 2.0, None, "the jam"), ("u", "a", 3.0, None, "jam")]
    reviews += [("u", "a", math.inf, None, "bun")]
    result_df = QUERIES["word_star_average"](spark, write_example(tmp_path, reviews))
    assert_same_rows(result_df, [("jam", 12, 45 / 12, 1, 10)])


def test_returns_top_ten_businesses_per_category_with_over_ten_ratings(spark, tmp_path):
    ratings = {
        **dict.fromkeys("abcdefghijk", [3.0] * 11),
        "x": [4.0] * 12,
        "y": [5.0] * 10 + [None],
    }
    reviews = [
        ("u", business_id, stars, None, None)
        for business_id, values in ratings.items()
        for stars in values
    ]
    data_dir = write_example(
        tmp_path, reviews, [(business_id, "Bar,Bar") for business_id in [*ratings, "x"]]
    )
    expected = [
        ("Bar", rank, business_id, 11, 3.0)
        for rank, business_id in enumerate("abcdefghi", 2)
    ]
    result_df = QUERIES["top_businesses_per_category"](spark, data_dir)
    assert_same_rows(result_df, [("Bar", 1, "x", 12, 4.0), *expected])
