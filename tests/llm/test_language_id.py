import math
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import language_id
from starsift.llm.language_id import fit_language_models, identify_language
from tests.llm.corpus import (
    assert_passed_through,
    docs_frame,
    random_text,
    with_clashing_columns,
)
from tests.samples import frame

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "lo", "mi", "tu"],
    "ak": ["ak", "ol", "im", "ut"],
    "ру": ["да", "ну", "ок"],
}


def random_language_text(rng, language, n_words):
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(3)
    rows = [
        (lang, random_language_text(rng, lang, rng.randint(20, 200)))
        for lang in list(SYLLABLES) * 1000
    ]
    rows += [(None, "unlabelled"), ("ka", None), ("mute", "123")]
    return fit_language_models(
        frame(spark, LABELLED_SCHEMA, rows), false_rejection_rate=0.05
    )


def predict_languages(spark, models, texts):
    return identify_language(
        docs_frame(spark, [(None, text) for text in texts]), models
    ).collect()


def test_identifies_unseen_texts_at_configured_false_rejection_rate(spark, rng, models):
    languages = list(SYLLABLES) * 300
    rows = predict_languages(
        spark,
        models,
        [random_language_text(rng, lang, rng.randint(20, 200)) for lang in languages],
    )
    assert [row.lang_pred for row in rows] == languages
    assert all(0.9 < row.score <= 1 for row in rows)
    assert 0.01 < np.mean([row.rejected for row in rows]) < 0.12


def test_rejects_unknown_language(spark, rng, models):
    rows = predict_languages(
        spark, models, [random_text(rng, 30) for _ in range(20)] + ["好吃" * 40]
    )
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in rows)


def test_edge_cases(spark, rng, models):
    mixed_language_text = (
        random_language_text(rng, "ka", 50_000)
        + " "
        + random_language_text(rng, "ak", 200_000)
    )
    rows = predict_languages(
        spark, models, [None, "", "12 ?!", "́", "ДАНУ", "ДАНУ", mixed_language_text]
    )
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["ру", "ру", "ak"]
    assert [(row.score, row.rejected) for row in rows[:4]] == [(0, True)] * 4
    docs = with_clashing_columns(docs_frame(spark, [(1, "kalo")]))
    assert_passed_through(identify_language(docs, models), "score", "lang_pred")
    assert predict_languages(spark, models, []) == []


def trigrams(text):
    padded = f"  {text} "
    return [padded[end - 3 : end] for end in range(3, len(padded) + 1)]


def kneser_ney(counts, ngram):
    if not ngram:
        return 2.0**-20
    lower_order_prob = kneser_ney(Counter(other[1:] for other in counts), ngram[1:])
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] or 1) / (
        (count_of_counts[1] or 1) + 2 * (count_of_counts[2] or 1)
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.mark.parametrize("bound", [{}, {"max_ngrams": 50}])
def test_cross_entropy_matches_kneser_ney_and_ties_break_alphabetically(
    spark, rng, bound
):
    texts = [random_text(rng, 12, "abcde") for _ in range(9)]
    rows = [(lang, text) for lang in ("second", "first") for text in texts]
    models = fit_language_models(frame(spark, LABELLED_SCHEMA, rows), order=3, **bound)
    counts = Counter(ngram for text in texts for ngram in trigrams(text))
    for row in predict_languages(
        spark, models, [random_text(rng, 5, "abcdef") for _ in range(6)]
    ):
        neg_log_probs = [
            -math.log2(kneser_ney(counts, ngram)) for ngram in trigrams(row.text)
        ]
        assert row.cross_entropy == pytest.approx(np.mean(neg_log_probs))
        assert (row.lang_pred, row.score) == ("first", 0.5)


def test_probabilities_sum_to_one_for_in_memory_and_stored_models(spark, rng):
    docs = frame(spark, LABELLED_SCHEMA, [("x", random_text(rng, 400, "aaaabbcdefg"))])
    models = fit_language_models(docs)
    stored_models = fit_language_models(docs, max_ngrams=200)
    assert isinstance(stored_models, language_id.StoredModels)
    assert (
        stored_models.grams.count()
        == sum(len(level.grams) - 1 for level in models.levels["x"])
        > 200
    )
    contexts = np.unique(
        language_id._extract_ngrams(["aaab zq"], 4)[0] >> 15 << 15
    ).tolist()
    for context in contexts:
        assert models.probabilities(
            "x", context + np.arange(1 << 15)
        ).sum() == pytest.approx(1)
    continuations = spark.range(1 << 15).withColumn(
        "context", F.explode(F.lit(contexts))
    )
    probabilities = stored_models.probabilities(
        continuations.selectExpr("context + id AS gram")
    )
    totals = probabilities.groupBy(F.shiftright("gram", 15)).sum("chance").collect()
    assert [total for _, total in totals] == pytest.approx([1] * len(contexts))


def test_stored_models_match_in_memory_predictions(spark, rng, as_if_large):
    rows = [
        (lang, random_language_text(rng, lang, 30))
        for lang in ["ka", "ak"] * 150 + ["ру"]
    ]
    texts = [random_language_text(rng, lang, 20) for lang in list(SYLLABLES) * 5]
    texts += [None, "", "12 ?!", random_text(rng, 30), texts[0]]
    docs = with_clashing_columns(docs_frame(spark, enumerate(texts)))
    fit = partial(
        fit_language_models,
        frame(spark, LABELLED_SCHEMA, rows),
        false_rejection_rate=0.2,
    )
    models, stored_models = fit(), fit(max_ngrams=100)
    assert models.limits
    assert stored_models.limits == {
        lang: pytest.approx(limit) for lang, limit in models.limits.items()
    }
    expected, actual = (
        identify_language(docs, model_set).orderBy("doc_id")
        for model_set in (models, stored_models)
    )
    for actual_row, expected_row in zip(
        actual.collect(), expected.collect(), strict=True
    ):
        assert actual_row.asDict() == pytest.approx(expected_row.asDict())
    assert_passed_through(actual, "score", "lang_pred")


def test_empty_training_set_predicts_undetermined(spark):
    models = fit_language_models(frame(spark, LABELLED_SCHEMA, []))
    assert [row.lang_pred for row in predict_languages(spark, models, ["words"])] == [
        "und"
    ]
