import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions import dates, stars, text
from starsift.functions.categories import split_categories
from starsift.functions.placement import get_partition_id
from tests import brute_force
from tests.samples import frame

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def evaluate(spark, func, values, data_type="string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(func(F.col("value"))).collect()]


def assert_maps(spark, func, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, func, cases, data_type), strict=True)) == cases
    )


def test_words(spark):
    cases = {
        "Don't STOP-me: 2nd café_x": ["don", "t", "stop", "me", "nd", "café", "x"],
        "x²y 好吃": ["x", "y", "好吃"],
        "e\u0301te": ["e", "te"],
        "a𝐀b": ["a𝐀b"],
        "İstanbul ΟΔΟΣ": ["i\u0307stanbul", "οδος"],
        "ΟΔΟΣ.Α Α.Σ": ["οδος", "α", "α", "σ"],
        "123 !!!": [],
        "": [],
        None: [],
    }
    assert_maps(spark, text.words, cases)


def test_words_tokenises_very_long_text(spark):
    (actual,) = evaluate(spark, text.words, ["ab " * 50_000 + "z" * 50_000])
    assert actual == ["ab"] * 50_000 + ["z" * 50_000]


@few_examples
@given(texts=st.lists(st.text("aZ éÉßİΣς'.-_1\n\xa0\u0301好𝐀😀"), min_size=20))
def test_words_matches_python_reference(spark, texts):
    assert evaluate(spark, text.words, texts) == [
        brute_force.words(value) for value in texts
    ]


def test_unicode_lowercasing_matches_python(spark):
    letters = [char for char in map(chr, range(0x20000)) if char.isalpha()]
    recognised_letters = [
        char for char in evaluate(spark, text.clean_text, letters) if char != " "
    ]
    texts = [f"A{char}.{char}b" for char in recognised_letters]
    assert len(recognised_letters) > 0.95 * len(letters)
    assert evaluate(spark, text.words, texts) == [
        brute_force.words(value) for value in texts
    ]


def test_clean_text_preserves_character_offsets(spark):
    assert_maps(spark, text.clean_text, {"It's 2 é😀!": "It s   é  ", None: None})


def test_split_categories(spark):
    cases = {
        "A,,B": ["A", "", "B"],
        "A,A": ["A", "A"],
        " ": [""],
        "A, ": ["A", ""],
        "A,": ["A", ""],
        ",": ["", ""],
        "\tA\xa0,B b\u3000": ["A", "B b"],
        "\u200bA": ["\u200bA"],
        "": [],
        None: [],
    }
    assert_maps(spark, split_categories, cases)


def test_strip_matches_python(spark):
    padded = [f"{chr(code_point)}x{chr(code_point)}" for code_point in range(0x3100)]
    assert evaluate(spark, text.strip, padded) == [value.strip() for value in padded]
    assert evaluate(spark, text.strip_end, padded) == [
        value.rstrip() for value in padded
    ]


def test_review_year(spark):
    invalid_cases = dict.fromkeys(
        ["201", " 2017", "-201", "２０１７", "31/12/2017", "201\n", "", None]
    )
    assert_maps(
        spark,
        dates.review_year,
        {"2017": 2017, "20179x": 2017, "0099-": 99, **invalid_cases},
    )


def test_review_day(spark):
    invalid_cases = dict.fromkeys(
        ["2017-02-29", "2017-2-3", "2017", "0000-01-01", "2017-13-01", None]
    )
    assert_maps(
        spark, dates.review_day, {"2016-02-29T1": date(2016, 2, 29), **invalid_cases}
    )


def test_review_time_ignores_daylight_saving(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    invalid_times = [
        "2017-03-12 24:00:00",
        "2017-03-12 02:30:60",
        "2017-03-12 02:30:00\n",
        "2017-03-12",
    ]
    cases = {
        "2017-03-12 02:30:00": datetime(2017, 3, 12, 2, 30),
        **dict.fromkeys(invalid_times),
    }
    assert_maps(spark, dates.review_time, cases)


def test_non_finite_stars_become_null(spark):
    values = [-1.0, 1e308, math.nan, math.inf, -math.inf, None]
    assert (
        evaluate(spark, stars.finite_or_null, values, "double")
        == [-1.0, 1e308] + [None] * 4
    )


def test_binary_rounding_matches_python(spark):
    means = [
        total / count
        for count in range(1, 101)
        for total in range(-count, 5 * count + 1)
    ]
    means += [1234567.85, 1e300, math.inf]
    assert evaluate(spark, stars.round_stars, means, "double") == [
        round(m, 1) for m in means
    ]


def test_half_up_rounding(spark):
    cases = {
        17 / 4: 4.3,
        15 / 4: 3.8,
        87 / 20: 4.4,
        89 / 20: 4.5,
        -0.25: -0.3,
        None: None,
    }
    assert_maps(spark, lambda mean: stars.round_stars(mean, "half_up"), cases, "double")


def test_unknown_rounding_mode_is_rejected():
    with pytest.raises(ValueError, match="rounding"):
        stars.round_stars("mean", "down")


def test_partition_id_uses_full_code_points(spark):
    keys = ["a", " a ", "😀x𝐀", "é1"]
    first_char_cases = {key: ord(key[0]) % 7 for key in keys}
    first_last_cases = {key: (31 * ord(key[0]) + ord(key[-1])) % 7 for key in keys}
    assert_maps(
        spark,
        lambda key: get_partition_id(key, "first_char", 7),
        {**first_char_cases, "": None},
    )
    assert_maps(
        spark,
        lambda key: get_partition_id(key, "first_last", 7),
        {**first_last_cases, None: None},
    )
