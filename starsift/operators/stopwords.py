"""Stopword removal by exact match.

A list within the size limits is inlined in the query plan as a hash set, which avoids a join and a
shuffle. Larger lists fall back to a join, with the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_INLINE_WORDS = 5000
MAX_INLINE_LENGTH = 200


def remove_stopwords(
    tokens: DataFrame, stopwords: DataFrame, *columns: str
) -> DataFrame:
    """Drop rows whose ``word``, or any of ``columns`` if given, is null, empty or a stopword."""
    inline_words = _collect_if_small(stopwords)
    df = tokens
    for name in columns or ("word",):
        df = df.filter(F.col(name) != "")
        if inline_words is None:
            df = df.join(stopwords.select(F.col("word").alias(name)), name, "left_anti")
        else:
            df = df.filter(~F.col(name).isin(inline_words))
    return df.select(*tokens.columns)


def remove_stopwords_from_lists(rows: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove stopwords from each row's ``words`` array, preserving order and duplicates."""
    inline_words = _collect_if_small(stopwords)
    if inline_words is not None:
        return rows.withColumn(
            "words", F.filter("words", lambda word: ~word.isin(inline_words))
        )
    keyed = rows.withColumn("_digest", F.sha2(F.array_join("words", " "), 256))
    # Each collected set is bounded by the length of its row's words array.
    matches = (
        keyed.select("_digest", F.explode(F.array_distinct("words")).alias("word"))
        .join(stopwords, "word", "left_semi")
        .groupBy("_digest")
        .agg(F.collect_set("word").alias("_found"))
    )
    to_remove = F.coalesce("_found", F.array())
    cleaned = F.filter("words", lambda word: ~F.array_contains(to_remove, word))
    return (
        keyed.join(matches, "_digest", "left")
        .withColumn("words", cleaned)
        .select(*rows.columns)
    )


def _collect_if_small(stopwords: DataFrame) -> list[str] | None:
    """Collect the stopwords to the driver, or return ``None`` if either size limit is exceeded."""
    word = F.col("word")
    bounded = F.when(F.length(word) <= MAX_INLINE_LENGTH, word)
    rows = (
        stopwords.filter(word.isNotNull())
        .select(bounded)
        .limit(MAX_INLINE_WORDS + 1)
        .collect()
    )
    entries = [entry for (entry,) in rows]
    return None if len(entries) > MAX_INLINE_WORDS or None in entries else entries
