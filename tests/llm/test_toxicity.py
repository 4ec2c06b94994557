"""Tests for the positive-unlabelled toxicity classifier. The insults are synthetic words."""

import random

import numpy as np
import pytest

from starsift.llm import toxicity
from starsift.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_passed_through,
    docs_frame,
    random_text,
    with_clashing_columns,
)

INSULTS = ["blorgish", "snarfwit", "grümpus", "zibblet", "quonker"]


def texts_frame(spark, texts):
    return docs_frame(spark, [(None, text) for text in texts])


def random_toxic_text(rng):
    return f"{random_text(rng, 40)} {', '.join(rng.sample(INSULTS, 2))}! {random_text(rng, 40)}"


def test_detects_unseen_toxic_texts_and_handles_edge_cases(spark, rng):
    positives = [random_toxic_text(rng) for _ in range(60)]
    unlabelled = [
        random_toxic_text(rng) if n % 10 == 0 else random_text(rng, 80)
        for n in range(600)
    ]
    train_dfs = [
        texts_frame(spark, [*texts, None, ""]) for texts in (positives, unlabelled)
    ]
    model = fit_toxicity(*train_dfs, prior=0.1, max_examples=400)

    def get_scores(texts):
        return [
            row.score
            for row in score_toxicity(texts_frame(spark, texts), model).collect()
        ]

    assert min(get_scores([random_toxic_text(rng).upper() for _ in range(50)])) >= 0.7
    assert max(get_scores([random_text(rng, 80) for _ in range(50)])) < 0.2
    filler = "calm words " * 150_000
    edge_cases = [None, "", "12", filler, filler + "zibblet", filler + "zibblet"]
    null, empty, digits, clean, toxic_suffix, duplicate = get_scores(edge_cases)
    assert 0 <= null == empty == digits == clean < toxic_suffix == duplicate <= 1
    docs_df = with_clashing_columns(texts_frame(spark, ["x"]))
    assert_passed_through(score_toxicity(docs_df, model), "score")

    repartitioned_dfs = (df.repartition(3) for df in train_dfs)
    refitted = fit_toxicity(*repartitioned_dfs, prior=0.1, max_examples=400)
    assert np.array_equal(refitted.weights, model.weights)


@pytest.fixture(scope="module")
def score_texts(spark):
    rng = random.Random(5)
    positives = [random_toxic_text(rng) for _ in range(60)]
    unlabelled = [
        random_toxic_text(rng) if n % 10 == 0 else random_text(rng, 80)
        for n in range(600)
    ]
    model = fit_toxicity(
        texts_frame(spark, positives), texts_frame(spark, unlabelled), prior=0.1
    )
    return lambda *texts: [
        row.score for row in score_toxicity(texts_frame(spark, texts), model).collect()
    ]


@pytest.mark.parametrize("n_words", [20_000, 200_000])
def test_classifies_very_long_texts(rng, score_texts, n_words):
    toxic_text = " ".join(random_toxic_text(rng) for _ in range(n_words // 80))
    sparse_insult_text = " ".join(
        f"{random_text(rng, n_words // 5)} {word}" for word in INSULTS
    )
    toxic_score, *non_toxic_scores = score_texts(
        toxic_text, random_text(rng, n_words), sparse_insult_text
    )
    assert max(non_toxic_scores) < 0.7 <= toxic_score


def test_repeating_toxic_text_does_not_lower_score(rng, score_texts):
    text = f"{random_toxic_text(rng)} "
    base_score, *repeated_scores = score_texts(text, text * 20, text * 2000)
    assert 0.7 <= base_score <= min(repeated_scores)


def test_detects_toxic_span_at_any_offset_in_long_text(rng, score_texts):
    words = random_text(rng, 100_000).split()
    span = " ".join(random_toxic_text(rng) for _ in range(5))
    offsets = (0, 1800, 50_000, len(words))
    assert (
        min(score_texts(*(" ".join([*words[:n], span, *words[n:]]) for n in offsets)))
        >= 0.7
    )


def test_training_keeps_clean_class_risk_non_negative():
    # Each positive example has a unique feature, which encourages overfitting.
    positives = toxicity._Hits(np.arange(50), np.arange(50), np.ones(50))
    unlabelled = toxicity._Hits(np.arange(0), np.arange(0), np.ones(500))
    parameters = np.append(*toxicity._minimise_risk(positives, unlabelled, 0.3, 50))
    assert (
        unlabelled.mean_score(parameters)[0] - 0.3 * positives.mean_score(parameters)[0]
        > -0.03
    )


@pytest.mark.parametrize(
    ("confirmed", "unlabelled"), [([], []), ([], ["a"]), (["a b", "a c"], [])]
)
def test_score_falls_back_to_prior_when_either_training_set_is_empty(
    spark, confirmed, unlabelled
):
    model = fit_toxicity(
        texts_frame(spark, confirmed), texts_frame(spark, unlabelled), prior=0.2
    )
    assert score_toxicity(
        texts_frame(spark, ["a"]), model
    ).first().score == pytest.approx(0.2)
    assert score_toxicity(texts_frame(spark, []), model).collect() == []
