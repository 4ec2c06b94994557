"""Column expressions for tokenizing free text.

A word is a maximal run of Unicode letters. Digits, apostrophes, hyphens and combining marks all
act as delimiters, and no Unicode normalization is applied.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; U+3000 has the highest code point.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; Spark's default ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_end(text: Column | str) -> Column:
    """Remove trailing Unicode whitespace. The lookbehind avoids quadratic time on interior runs."""
    return F.regexp_replace(text, rf"(?<![{WHITESPACE}])[{WHITESPACE}]+\z", "")


def clean_text(text: Column | str) -> Column:
    """Replace every character that is not a letter with a space."""
    return F.regexp_replace(text, r"\P{L}", " ")


def tokenize(text: Column | str) -> Column:
    """Extract runs of letters, preserving order and case. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), 0)


def split_on_spaces(text: Column | str) -> Column:
    """Split ``text`` on ASCII spaces, a cheap pre-tokenization step that never splits a word."""
    return F.split(F.coalesce(text, F.lit("")), " ")


def lowercase(word: Column | str) -> Column:
    """Convert to lowercase using full, locale-independent Unicode case mapping."""
    return F.lower(word)


def words(text: Column | str) -> Column:
    """Return the individually lowercased tokens of ``text``, preserving order and duplicates.

    Lowercasing the whole string first is much cheaper and is equivalent unless it contains
    ``İ``, which gains a combining dot that would split the token, or ``Σ``, whose lowercase
    form depends on letters beyond adjacent punctuation. Such strings are tokenized first.
    """
    fallback_tokens = F.split(lowercase(F.array_join(tokenize(text), " ")), " ")
    has_special_casing = F.contains(text, F.lit("İ")) | F.contains(text, F.lit("Σ"))
    return F.when(has_special_casing, fallback_tokens).otherwise(
        tokenize(lowercase(text))
    )
