"""Tests for strict JSON Lines parsing. The malformed lines are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starsift.sources.exports import (
    BUSINESS_FIELDS,
    BUSINESS_ID,
    REVIEW_FIELDS,
    STARS,
    read_businesses,
    read_reviews,
)
from starsift.sources.lines import read_lines, read_stopwords
from starsift.sources.records import list_faults, parse_lines
from tests.samples import lines_frame, write_exports, write_lines


def parse_column_by_line(spark, lines, fields, column):
    rows = parse_lines(lines_frame(spark, list(lines)), fields).collect()
    return {row.line: row[column] for row in rows}


def test_classifies_line_errors(spark):
    valid = ["{}", ' \t{"a": [1, {"b": null}]} \r', '{"business_id": {"k": 1, "k": 2}}']
    malformed = [
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{},",
        "{}]",
        '{}],"x":[1',
        '{},"x":1',
        "{}\x0c",
    ]
    malformed += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": 1,}',
        '{"a": [1,]}',
    ]
    malformed += [
        '{"a": "\t"}',
        r'{"a": "\x"}',
        "{a: 1}",
        "{} // note",
        "\ufeff{}",
        "\xa0",
        "1 2",
    ]
    # Injection cases: these try to close or imitate a wrapper a parser might put around the line.
    valid += ['{"business_id":"a","starsift_end_of_line":"x","values":1,"unparsed":2}']
    malformed += [
        '],"values":[{"business_id":"b"}',
        '{"a":1}],"values":[{"business_id":"b"}',
    ]
    malformed += ['{"business_id":"a"},{"starsift_end_of_line":true}', "{},{}]}"]
    expected = {
        **dict.fromkeys(valid),
        **dict.fromkeys(malformed, "malformed"),
        **dict.fromkeys(["", "  ", "\t\r"], "blank"),
        **dict.fromkeys(
            ["[]", "[{}]", "null", "503", '"text"', '""', " true "], "not_object"
        ),
    }
    assert (
        parse_column_by_line(spark, expected, [BUSINESS_ID], "line_fault") == expected
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    edits=st.lists(
        st.tuples(
            st.integers(0, 75), st.integers(0, 6), st.text('{}[]",:\\ 1e-', max_size=3)
        ),
        min_size=150,
    )
)
def test_fuzzed_line_validation_matches_python_json(spark, edits):
    valid_line = r'{"business_id": "a\u00e9\"", "x": [{"y": -1.5e2}, [], true], "z": {"k": null}}'
    expected = {}
    for start, length, inserted in edits:
        line = valid_line[:start] + inserted + valid_line[start + length :]
        try:
            expected[line] = (
                None if isinstance(json.loads(line), dict) else "not_object"
            )
        except ValueError:
            expected[line] = "malformed"
    assert (
        parse_column_by_line(spark, expected, [BUSINESS_ID], "line_fault") == expected
    )


def test_stars_accepts_number_or_plain_decimal_string(spark):
    valid = {
        "4": 4.0,
        "4.50": 4.5,
        "-1e1": -10.0,
        '"4.0"': 4.0,
        '"-07"': -7.0,
        "1" * 41: 1e41 / 9,
    }
    invalid = [
        '"five"',
        '"4,5"',
        '""',
        '" 4"',
        r'"4\n"',
        '"1e1"',
        '"4."',
        '"NaN"',
        "true",
        "1e999",
    ]
    expected = {
        f'{{"stars": {text}}}': valid.get(text) for text in [*valid, *invalid, "[4]"]
    }
    assert parse_column_by_line(spark, expected, [STARS], "stars") == pytest.approx(
        expected
    )


def test_uses_last_top_level_field_with_exact_name(spark):
    expected = {
        '{"business_id": 1, "business_id": "b"}': "b",
        '{"business_id": "a", "business_id": null}': None,
        '{"Business_id": "a"}': None,
        '{"reply": {"business_id": "a"}}': None,
        r'{"business\u005fid": "\ud835\udc00\n"}': "𝐀\n",
        '{"business_id": 7}': None,
    }
    assert (
        parse_column_by_line(spark, expected, [BUSINESS_ID], "business_id") == expected
    )


def test_distinguishes_strings_from_other_json_types(spark):
    non_strings = [
        "12",
        "-1.5e3",
        "1e999",
        "true",
        "null",
        "[]",
        '["s"]',
        '{"a": {"k": 1, "k": 2}}',
    ]
    prefixes = ['"name": {"a": {"k": 1, "k": 2}, "business_id": "x"}']
    prefixes.append('"name": ' + json.dumps('\\"\n' * 20_000 + "\\"))
    expected = {}
    for prefix in prefixes:
        expected |= {
            f'{{{prefix}, "business_id": {text}}}': None for text in non_strings
        }
        expected |= {
            f'{{{prefix}, "business_id": {json.dumps(text)}}}': text
            for text in non_strings
        }
    assert (
        parse_column_by_line(spark, expected, BUSINESS_FIELDS, "business_id")
        == expected
    )


def test_reports_field_validation_errors(spark):
    review = '{"user_id": null, "business_id": null, "stars": "x", "date": "17-01-01"}'
    errors = list_faults(lines_frame(spark, [review, "{"]), REVIEW_FIELDS).drop(
        "origin"
    )
    assert sorted(errors.collect()) == [
        (1, "business_id", "null"),
        (1, "date", "invalid"),
        (1, "stars", "invalid"),
        (1, "text", "missing"),
        (2, "", "malformed"),
    ]
    business_lines = [
        '{"business_id": "", "name": 5}',
        '{"business_id": "a", "categories": ["A"]}',
    ]
    errors = list_faults(lines_frame(spark, business_lines), BUSINESS_FIELDS).drop(
        "origin"
    )
    assert errors.collect() == [(2, "categories", "invalid")]


def test_readers_fail_on_bad_line_unless_lenient(spark, tmp_path):
    paths = write_exports(tmp_path, ['{"user_id": "u1"}'], [""])
    with pytest.raises(
        PySparkException, match='bad line 10: business_id missing.*"u1"'
    ):
        read_reviews(spark, paths.reviews).count()
    with pytest.raises(PySparkException, match="bad line 6: blank"):
        read_businesses(spark, paths.businesses).count()
    assert read_reviews(spark, paths.reviews, strict=False).count() == 9
    assert read_businesses(spark, paths.businesses, strict=False).count() == 5


def test_line_ids_preserve_order_across_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    lines = [str(i) for i in range(1000)]
    lines_df = read_lines(spark, write_lines(tmp_path / "numbers.txt", lines))
    assert lines_df.rdd.getNumPartitions() > 3
    assert [row.line for row in sorted(lines_df.collect())] == lines


def test_line_ids_preserve_order_across_files_of_different_sizes(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [str(i) for i in range(1000)]
    for name, part in {"a": lines[:2], "b c": lines[2:900], "c": lines[900:]}.items():
        write_lines(tmp_path / f"{name}.txt", part)
    assert [
        row.line for row in sorted(read_lines(spark, str(tmp_path)).collect())
    ] == lines


def test_errors_include_source_file_name(spark, tmp_path):
    write_lines(tmp_path / "part-0.json", ['{"business_id": "a"}'] * 9)
    write_lines(tmp_path / "part-1.json", ["{"])
    with pytest.raises(
        PySparkException, match="malformed; in .*part-1.json from byte 0"
    ):
        read_businesses(spark, str(tmp_path)).count()
    (error,) = list_faults(read_lines(spark, str(tmp_path)), BUSINESS_FIELDS).collect()
    assert "part-1.json" in error.origin


def test_read_stopwords_strips_only_trailing_whitespace(spark, tmp_path):
    path = write_lines(
        tmp_path / "stopwords.txt", ["the", "the\xa0\t", " so", "The", ""]
    )
    assert sorted(read_stopwords(spark, path).collect()) == [
        ("",),
        (" so",),
        ("The",),
        ("the",),
    ]
