import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.models import recommendations
from starsift.models.category_suggestions import suggest_categories
from starsift.models.ratings import predict_ratings
from starsift.models.recommendations import recommend_businesses
from starsift.models.segments import segment_users
from starsift.models.text_stars import predict_stars_from_text
from starsift.models.topics import review_topics
from starsift.operators import skew
from starsift.plans import models
from starsift.sources.tables import Tables
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import businesses_frame, frame, read_rows, reviews_frame


def relative_rmse(folder, actual, predicted):
    """Return the RMSE divided by that of a baseline that always predicts the training mean."""
    rated = filter(brute_force.is_rated, read_rows(folder, "reviews"))
    train_mean = np.mean(
        [row["stars"] for row in rated if (brute_force.year(row) or 9999) < 2019]
    )
    return np.linalg.norm(actual - predicted) / np.linalg.norm(actual - train_mean)


def make_synthetic_words(n_words):
    return list(map("".join, itertools.product("bcdfghklmn", repeat=4)))[:n_words]


def read_holdout_reviews(folder):
    rated = filter(brute_force.is_rated, read_rows(folder, "reviews"))
    return [row for row in rated if (brute_force.year(row) or 0) >= 2019]


def invert_holdout_stars(reviews_df):
    stars = F.col("stars")
    return reviews_df.withColumn(
        "stars", F.when(F.col("date") >= "2019", 6 - stars).otherwise(stars)
    )


@pytest.mark.parametrize("hot_rows", [skew.HOT_ROWS, 20])
def test_adjusted_ratings(spark, odd_folder, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    expected = brute_force.adjusted_ratings(read_rows(odd_folder, "reviews"))
    assert_same_rows(models.leniency_adjusted_ratings(spark, odd_folder), expected)


def test_rating_prediction_beats_mean_baseline_on_holdout(spark, medium_folder):
    result_pdf = models.rating_prediction(spark, medium_folder).toPandas()
    assert (
        relative_rmse(
            medium_folder, result_pdf.actual_stars, result_pdf.predicted_stars
        )
        < 0.9
    )


def test_rating_prediction_covers_holdout_pairs_without_label_leakage(
    spark, odd_folder
):
    reviews_df = Tables(spark, odd_folder).reviews
    rows = predict_ratings(reviews_df, 2019).drop("actual_stars").collect()
    pairs = {
        (row["user_id"], row["business_id"]) for row in read_holdout_reviews(odd_folder)
    }
    assert sorted(row[:2] for row in rows) == sorted(
        pair for pair in pairs if None not in pair
    )
    assert all(1 <= row.predicted_stars <= 5 for row in rows)
    inverted_result_df = predict_ratings(invert_holdout_stars(reviews_df), 2019)
    assert_same_rows(inverted_result_df.drop("actual_stars"), rows)


def test_stars_from_text_beats_mean_baseline_on_holdout(spark, medium_folder):
    result_pdf = models.stars_from_text(spark, medium_folder).toPandas()
    assert (
        relative_rmse(medium_folder, result_pdf.stars, result_pdf.predicted_stars) < 0.7
    )


def test_stars_from_text_learns_signal_across_large_vocabulary(spark, stopwords):
    rows = [
        {"text": word, "stars": 1.0 + i % 5, "date": date}
        for i, word in enumerate(make_synthetic_words(3000))
        for date in ["2018"] * 4 + ["2019"]
    ]
    result_pdf = predict_stars_from_text(
        reviews_frame(spark, rows), stopwords, 2019
    ).toPandas()
    error = np.linalg.norm(result_pdf.stars - result_pdf.predicted_stars)
    assert error < 0.5 * np.linalg.norm(result_pdf.stars - 3)


def test_stars_from_text_covers_holdout_reviews_without_label_leakage(
    spark, odd_folder, stopwords
):
    reviews_df = Tables(spark, odd_folder).reviews
    rows = predict_stars_from_text(reviews_df, stopwords, 2019).drop("stars").collect()
    assert len(rows) == len(read_holdout_reviews(odd_folder))
    assert all(1 <= row.predicted_stars <= 5 for row in rows)
    inverted_result_df = predict_stars_from_text(
        invert_holdout_stars(reviews_df), stopwords, 2019
    )
    assert_same_rows(inverted_result_df.drop("stars"), rows)


@pytest.mark.parametrize(("n_training", "expected"), [(0, 3.0), (9, 5.0)])
def test_predictions_with_empty_or_constant_training_data(
    spark, stopwords, n_training, expected
):
    row = {
        "user_id": "u",
        "business_id": "b",
        "stars": 10.0,
        "date": "2018",
        "text": "fine",
    }
    reviews_df = reviews_frame(
        spark, [row] * n_training + [{**row, "date": "2019", "user_id": "v"}]
    )
    assert (
        predict_stars_from_text(reviews_df, stopwords, 2019).first().predicted_stars
        == expected
    )
    assert predict_ratings(reviews_df, 2019).first().predicted_stars == expected


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_category_suggestions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    categories = brute_force.categories(folder)
    category_counts = Counter(
        category for names in categories.values() for category in names
    )
    labels = set(
        sorted(category_counts, key=lambda name: (-category_counts[name], name))[:10]
    )
    expected_splits = {
        business: "held_out" if categories[business] else "uncategorized"
        for _, business in brute_force.links(folder)
        if business and (not categories[business] or ord(business[0]) % 5 == 0)
    }
    rows = models.category_from_reviews(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected_splits.items())
    assert {row.predicted_category for row in rows} <= labels
    hits = [
        label in categories[business]
        for business, _, label in rows
        if categories[business] & labels
    ]
    assert tables == "odd_folder" or np.mean(hits) > 0.8


@pytest.mark.parametrize(("listed", "expected"), [("d", None), ("a", "Food")])
def test_category_suggestion_requires_training_business_but_not_text(
    spark, listed, expected
):
    reviews_df = reviews_frame(spark, [{"business_id": listed}, {"business_id": "x"}])
    businesses_df = businesses_frame(
        spark, [{"business_id": listed, "categories": "Food"}]
    )
    result_df = suggest_categories(reviews_df, businesses_df).where("business_id = 'x'")
    assert result_df.collect() == [("x", "uncategorized", expected)]


def test_segmentation_converges_to_compact_clusters(spark, medium_folder):
    users_pdf = models.user_segments(spark, medium_folder).toPandas()
    points = np.column_stack(
        [
            np.log(users_pdf.n_reviews),
            users_pdf.avg_stars,
            np.log1p(users_pdf.avg_chars),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(users_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() > 0.97
    assert distances[users_pdf.index, users_pdf.segment].sum() < 0.5 * (points**2).sum()


def test_users_with_identical_features_share_a_segment(spark):
    rows = [
        {"user_id": user, "stars": 4.0, "text": text}
        for user in "ab"
        for text in ("𝐀b", None)
    ]
    rows += [{"user_id": None, "stars": 1.0}, {"user_id": "c", "stars": float("nan")}]
    assert_same_rows(
        segment_users(reviews_frame(spark, rows)), [(u, 2, 4.0, 1.0, 0) for u in "ab"]
    )


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder"])
def test_recommends_up_to_ten_unreviewed_businesses_per_user(spark, request, tables):
    folder = request.getfixturevalue(tables)
    reviewed = defaultdict(set)
    recommended = defaultdict(dict)
    for user, business in brute_force.links(folder):
        reviewed[user].add(business)
    businesses = set().union(*reviewed.values()) - {None}
    for row in models.business_recommendations(spark, folder).collect():
        recommended[row.user_id][row.business_id] = row.rank
    assert None not in recommended
    for user in set(reviewed) - {None}:
        unreviewed = businesses - reviewed[user]
        assert set(recommended[user]) <= unreviewed
        assert sorted(recommended[user].values()) == list(
            range(1, min(10, len(unreviewed)) + 1)
        )


def test_recommendations_recover_held_out_positives(spark):
    rng, rows, held_out = random.Random(5), [], {}
    for i in range(160):
        user, cluster = f"u{i}", i % 8
        held_out[user], *positives = rng.sample(
            [f"b{cluster}-{n}" for n in range(7)], 5
        )
        rows += [
            {"user_id": user, "business_id": business, "stars": 5.0}
            for business in positives
        ]
        rows.append(
            {"user_id": user, "business_id": f"dump{rng.randrange(9)}", "stars": 1.0}
        )
    recommended = recommend_businesses(reviews_frame(spark, rows), k=3).collect()
    assert sum(
        held_out[row.user_id] == row.business_id for row in recommended
    ) > 0.9 * len(held_out)


def test_early_termination_does_not_change_recommendations(
    spark, medium_folder, monkeypatch
):
    def collect_recommendations():
        result_df = models.business_recommendations(spark, medium_folder)
        return sorted(result_df.select("user_id", "rank", "business_id").collect())

    exhaustive_results = collect_recommendations()
    monkeypatch.setattr(recommendations, "BLOCK_BUSINESSES", 150)
    assert collect_recommendations() == exhaustive_results


def test_recommendations_are_exact_with_only_the_first_block_collected(
    spark, monkeypatch, as_if_large
):
    rng = np.random.default_rng(4)
    user_factors, item_factors = (
        rng.integers(-1, 2, (n, 32)).astype(float) for n in (30, 95)
    )
    user_factors[0] = 0
    popularity = np.arange(95.0)[::-1] // 10
    is_seen = rng.random((30, 95)) < 0.2
    is_seen[1, :93] = is_seen[2] = True
    scores = user_factors @ item_factors.T + popularity
    expected = []
    for user, user_scores in enumerate(scores):
        top_k = [
            int(n)
            for n in np.argsort(-user_scores, kind="stable")
            if not is_seen[user, n]
        ][:5]
        expected += [
            (str(user), rank, n, float(user_scores[n]))
            for rank, n in enumerate(top_k, 1)
        ]

    user_rows = [
        (str(user), vector) for user, vector in enumerate(user_factors.tolist())
    ]
    users_df = frame(spark, "user_id string, vector array<double>", user_rows)
    seen_pairs = [(str(user), item) for user, item in np.argwhere(is_seen).tolist()]
    seen_df = frame(spark, "user_id string, place long", seen_pairs)
    item_rows = zip(range(95), item_factors.tolist(), popularity.tolist(), strict=True)
    ranking_df = frame(
        spark, "place long, vector array<double>, popularity double", item_rows
    )
    collected = []
    original_to_arrow = type(ranking_df).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(ranking_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(recommendations, "BLOCK_BUSINESSES", 20)
    monkeypatch.setattr(recommendations, "GROUP_USERS", 8)
    result_df = recommendations._find_top_candidates(users_df, seen_df, ranking_df, 5)
    assert sum(map(len, collected)) == 20
    assert_same_rows(result_df.select("user_id", "rank", "place", "affinity"), expected)


def build_niche_search(spark, n_users):
    """Check the top 3 for users who prefer the least popular of 60 businesses and have seen the most popular."""
    users_df = spark.range(n_users).selectExpr(
        "string(id) user_id", "array_repeat(1d, 32) vector"
    )
    ranking_df = spark.range(60).selectExpr(
        "id place",
        "array_repeat(if(id = 59, 4d, 0d), 32) vector",
        "double(60 - id) popularity",
    )
    seen_df = users_df.selectExpr("user_id", "0L place")
    result_df = recommendations._find_top_candidates(users_df, seen_df, ranking_df, 3)
    expected = [(1, 59, n_users), (2, 1, n_users), (3, 2, n_users)]
    assert_same_rows(result_df.groupBy("rank", "place").count(), expected)


def test_high_scoring_long_tail_business_does_not_prevent_early_termination(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "BLOCK_BUSINESSES", 20)
    monkeypatch.setattr(
        recommendations, "_later_entries", lambda *_: pytest.fail("still open")
    )
    build_niche_search(spark, 10)


def test_each_scoring_partition_holds_about_one_user_group(spark, monkeypatch):
    partition_sizes = []
    original_with_offers = recommendations._with_offers

    def spy_with_offers(users_df, candidates):
        rows = users_df.select(F.spark_partition_id(), "seen").collect()
        partition_sizes.extend(
            Counter(partition_id for partition_id, _ in rows).values()
        )
        return original_with_offers(users_df, candidates)

    monkeypatch.setattr(recommendations, "_with_offers", spy_with_offers)
    monkeypatch.setattr(recommendations, "GROUP_USERS", 100)
    build_niche_search(spark, 2000)
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 150


def test_recommendation_recall_beats_popularity_baseline(spark, medium_folder):
    reviews_df = Tables(spark, medium_folder).reviews.dropna(
        subset=["user_id", "business_id"]
    )
    is_held_out = F.pmod(F.xxhash64("user_id", "business_id"), 5) == 0
    train_df = reviews_df.where(~is_held_out)
    positives = reviews_df.where(is_held_out & (F.col("stars") >= 4))
    seen, positives = (
        set(df["user_id", "business_id"].collect()) for df in (train_df, positives)
    )
    popular = [
        business
        for business, _ in Counter(
            business for _, business in sorted(seen)
        ).most_common()
    ]
    baseline = {
        pair
        for user in {user for user, _ in seen}
        for pair in [
            (user, business) for business in popular if (user, business) not in seen
        ][:10]
    }
    recommended = set(
        recommend_businesses(train_df)["user_id", "business_id"].collect()
    )
    assert len(recommended & positives) > 1.1 * len(baseline & positives)


def test_topic_model_recovers_ground_truth_topics(spark, stopwords):
    rng = random.Random(6)
    true_topics = [
        f"{stem}a {stem}b {stem}c {stem}d".split() for stem in ("soup", "tyre", "hair")
    ]
    rows = [
        {
            "business_id": f"b{n % 60}",
            "text": " the ".join(rng.choices(true_topics[n % 3], k=8)),
        }
        for n in range(300)
    ]
    rows += [
        {"business_id": "silent", "text": None},
        {"business_id": None, "text": "soupa"},
    ]
    result_df = review_topics(
        reviews_frame(spark, rows), stopwords, n_topics=3, n_leading_words=4
    )
    top_words = defaultdict(list)
    topic_distributions = defaultdict(dict)
    for section, topic, item, _, weight in sorted(result_df.collect()):
        if section == "topic_word":
            top_words[topic].append(item)
        else:
            topic_distributions[item][topic] = weight
    assert sorted(top_words.values()) == sorted(true_topics)
    assert topic_distributions.pop("silent") == pytest.approx(
        dict.fromkeys(range(3), 1 / 3)
    )
    assert len(topic_distributions) == 60
    for business, distribution in topic_distributions.items():
        assert sum(distribution.values()) == pytest.approx(1)
        assert (
            top_words[max(distribution, key=distribution.get)]
            == true_topics[int(business[1:]) % 3]
        )


def test_topic_model_handles_large_vocabulary_and_ignores_outlier_review(
    spark, stopwords
):
    rng = random.Random(6)
    vocabulary = make_synthetic_words(4500)
    rows = [
        {
            "business_id": str(i),
            "text": " ".join(rng.sample(vocabulary[i % 3 :: 3], 80)),
        }
        for i in range(600)
    ]
    rows.append({"business_id": "odd", "text": "wow wow"})
    actual = review_topics(reviews_frame(spark, rows), stopwords, n_topics=3).collect()
    dominant_topics = [
        row for row in actual if row[:1] == ("business_topic",) and row.weight > 0.8
    ]
    topic_alignment = {
        (row.topic, int(row.item) % 3) for row in dominant_topics if row.item != "odd"
    }
    assert (
        len(dominant_topics) >= 600
        and len(topic_alignment) == len(dict(topic_alignment)) == 3
    )
    top_words = [row for row in actual if row.section == "topic_word"]
    assert {
        (row.topic, vocabulary.index(row.item) % 3) for row in top_words
    } == topic_alignment


def test_topic_model_handles_texts_without_latent_topics(spark, odd_folder):
    result_pdf = models.review_topics(spark, odd_folder).toPandas().set_index("section")
    assert result_pdf.loc["topic_word"].groupby("topic").size().tolist() == [10] * 10
    weight_sums = result_pdf.loc["business_topic"].groupby("item").weight.sum()
    assert set(weight_sums.index) == {
        business for _, business in brute_force.links(odd_folder)
    } - {None}
    assert np.allclose(weight_sums, 1)
