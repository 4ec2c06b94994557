"""Rule-based quality filtering: drop failing lines, then flag documents that lose too much text."""

import itertools
from collections import Counter
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.rows import unique_column_name, encode_utf8, expand_struct
from starsift.workers import make_arrow_udf

# Link and button labels, matched against the whole line.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases that mark a short line as a legal notice, a banner or filler.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    r"copyright (\(c\)|©|\d{4})",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of (service|use)",
    "uses? cookies",
)
# Longer lines are treated as paragraphs, which may contain these phrases without being boilerplate.
_MAX_BOILERPLATE_CHARS = 200

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_NOISE_PATTERN = r"[!#$%&*<=>@^_|~]"
_SEPARATOR = r"[|>»›·•]"

_SYMBOLS = b"#*$%&|<>"
_STATISTICS_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
    "n_repeat_words: long>"
)

LineRule = Callable[[Column], Column]


def is_navigation(line: Column) -> Column:
    """Check whether the line is a menu label or a breadcrumb-style list of short items."""
    n_separators = F.regexp_count(line, F.lit(_SEPARATOR))
    is_breadcrumb = n_separators >= F.greatest(F.length(line) / 30, F.lit(2))
    return is_breadcrumb | line.rlike(rf"(?i)^\W*+({'|'.join(MENU_LABELS)})\W*$")


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is short and contains a legal notice or banner phrase."""
    return (F.length(line) <= _MAX_BOILERPLATE_CHARS) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )


def is_badly_punctuated(line: Column) -> Column:
    """Check whether the line has no sentence-ending punctuation or too many symbols.

    The symbol count must exceed both two and 10% of the line length.
    """
    is_noisy = F.regexp_count(line, F.lit(_NOISE_PATTERN)) > F.greatest(
        F.length(line) / 10, F.lit(2)
    )
    return ~line.rlike(_SENTENCE_END) | is_noisy


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_loss: float = 0.5,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add the cleaned text, rule violations and a pass/fail flag to every row.

    - ``clean_text``: the lines that pass all ``rules``, excluding blank and duplicate lines.
    - ``broken_rules``: the name of the first rule violated by each distinct failing line.
    - ``lost_share``: the fraction of characters, across distinct lines, that are in failing lines.
    - The columns from :func:`with_statistics`, computed on the original text.
    - ``base_failed``: the text has fewer than ``min_words`` words, or more than
      ``max_repeat_share`` of them are in repeated word trigrams.
    - ``kept``: the text passes those base checks, and ``lost_share`` is at most ``max_loss``.

    Values exactly at a threshold pass. Null and blank texts are treated as empty, with no loss.
    Texts are never truncated, and rows are evaluated independently, so duplicate rows are retained.
    Other columns are preserved unless they share a name with an output column.
    """

    def evaluate_line(line: Column) -> Column:
        violations = (F.when(rule(line), name) for name, rule in rules.items())
        first_violation = F.coalesce(*violations, F.lit(None).cast("string"))
        return F.struct(line.alias("line"), first_violation.alias("broken"))

    def count_chars(lines: Column) -> Column:
        return F.length(F.array_join(lines["line"], ""))

    all_lines = F.split(F.coalesce(text_col, F.lit("")), "\n")
    lines = F.array_distinct(F.filter(all_lines, lambda line: line.rlike(r"\S")))
    results_col = unique_column_name(docs)
    passed = F.filter(results_col, lambda result: result["broken"].isNull())
    failed = F.filter(results_col, lambda result: result["broken"].isNotNull())
    n_words = F.col("n_words")
    output_columns = {
        "clean_text": F.array_join(passed["line"], "\n"),
        "broken_rules": failed["broken"],
        "lost_share": count_chars(failed)
        / F.greatest(count_chars(F.col(results_col)), F.lit(1)),
        "base_failed": (n_words < min_words)
        | (F.col("n_repeat_words") > max_repeat_share * n_words),
    }
    return (
        with_statistics(docs, text_col)
        .withColumn(results_col, F.transform(lines, evaluate_line))
        .withColumns(output_columns)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_loss))
        .drop(results_col)
    )


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add five text statistics columns, all zero for null text.

    - ``n_words``: the number of words, split on ASCII whitespace.
    - ``word_chars``: the number of code points in words.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in word trigrams that occur more than once.
    """
    statistics_udf = make_arrow_udf(
        docs.sparkSession, _compute_batch_statistics, _STATISTICS_SCHEMA
    )
    return expand_struct(docs, statistics_udf(encode_utf8(text_col)))


def _compute_batch_statistics(texts: pa.Array) -> list[tuple]:
    return [_compute_text_statistics(text) for text in texts.to_pylist()]


def _compute_text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    gaps = (
        next_start - start
        for start, next_start in itertools.pairwise([*repeat_starts, len(words)])
    )
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        sum(min(gap, 3) for gap in gaps),
    )
