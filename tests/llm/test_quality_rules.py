import re
from collections import Counter

import pytest

from starsift.llm.quality_rules import clean_lines, with_statistics
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_passed_through,
    docs_frame,
    random_text,
    with_clashing_columns,
)


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark, rng):
    fragments = [
        "a",
        "b",
        "😀é",
        "#",
        "<x>",
        "\xa0",
        "\x1c",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [None, "", "a a a", "a a a a", random_text(rng, 300_000, "ab")]
    expected = [
        (doc_id, *reference_statistics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        with_statistics(docs_frame(spark, enumerate(texts))).drop("text"), expected
    )


def test_each_rule_removes_matching_lines(spark):
    expected_violations = {
        "The river rose in May.": None,
        'She said "stop!"': None,
        "它很好吃。": None,
        "It rained. The rest was cut o": None,
        "Our privacy policy was the subject of "
        + "a long talk, " * 20
        + "and so on.": None,
        "Home | News | Contact.": "navigation",
        "« Previous": "navigation",
        "Copyright 2020 Example. All Rights Reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "a heading with no end": "punctuation",
        "version 3.14 of it": "punctuation",
        "BUY!! NOW!! CHEAP$$$": "punctuation",
    }
    text = "\n".join([*expected_violations, " ", "", "The river rose in May."])
    row = clean_lines(docs_frame(spark, [(1, text)])).first()
    assert row.clean_text.split("\n") == [
        line for line, rule in expected_violations.items() if not rule
    ]
    assert row.broken_rules == [rule for rule in expected_violations.values() if rule]
    n_removed_chars = sum(
        len(line) for line, rule in expected_violations.items() if rule
    )
    assert row.lost_share == pytest.approx(
        n_removed_chars / sum(map(len, expected_violations))
    )


def test_quality_flags_for_edge_cases(spark, rng):
    valid_text = random_text(rng, 50) + "."
    expected = [
        (valid_text, False, True),
        (valid_text, False, True),
        (f"{valid_text}\n{'x' * len(valid_text)}", False, True),
        (f"{valid_text}\n{'x' * len(valid_text)}x", False, False),
        (random_text(rng, 49) + ".", True, False),
        ("Again and again. " * 40, True, False),
        ("\n".join(random_text(rng, 9) + "." for _ in range(20_000)), False, True),
        (None, True, False),
        ("", True, False),
    ]
    docs = with_clashing_columns(
        docs_frame(spark, [(None, text) for text, *_ in expected])
    )
    assert_same_rows(clean_lines(docs).select("text", "base_failed", "kept"), expected)
    assert_passed_through(clean_lines(docs), "kept")


def test_custom_rules_override_defaults(spark):
    docs = docs_frame(spark, [(1, "keep\nDROP")])
    rules = {"upper": lambda line: line.rlike("[A-Z]")}
    assert clean_lines(docs, rules).first().clean_text == "keep"


def test_empty_input(spark):
    assert clean_lines(docs_frame(spark, [])).collect() == []
