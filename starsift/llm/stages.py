"""Pipeline stages from raw corpus to token ids. Each takes a session, documents and a data folder.

All stages except ``tokenize`` preserve the input columns, including extra columns with any name.
Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import byte_bpe, mixing
from starsift.llm.line_dedup import dedup_lines
from starsift.llm.near_dedup import drop_near_duplicates
from starsift.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_vocabulary,
    train_toxicity,
)
from starsift.llm.rows import unique_column_name, encode_utf8
from starsift.llm.toxicity import score_toxicity
from starsift.workspace import spread


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the folder's ``labels`` table.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null and empty
    texts get the lowest score. A score equal to the threshold counts as toxic.
    """
    docs, score_col = spread(docs), unique_column_name(docs)
    scored = score_toxicity(
        docs, train_toxicity(spark, docs, folder), score_col=score_col
    )
    return scored.filter(F.col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified documents. Null and blank input texts are kept. Each line
    is kept under the smallest id containing it (nulls last), in all rows with the same id and text.
    """
    deduped = dedup_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    is_unchanged = F.col("n_removed") == 0
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("row")["n_chars"]).otherwise(
            F.length("text")
        ),
    }
    output_cols = (
        updated_cols.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    )
    # Filter with explode: a predicate would be pushed down, rebuilding every text twice.
    explode_filter = F.explode(
        F.when(is_unchanged | F.col("text").rlike(r"\S"), F.array(F.lit(True)))
    )
    return deduped.withColumn("is_kept", explode_filter).select(*output_cols)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Null ids come last, and of repeated rows one stays. Null and wordless texts resemble nothing.
    """
    return drop_near_duplicates(spread(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their original id.

    A null source is treated as its own source. Null and empty texts have size zero but are sampled
    normally. Rows with the same id and text are sampled together.
    """
    return mixing.mix(
        spread(docs), mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's id, source, token count, ``token_ids`` and whether its text round-trips.

    Null and empty texts have no tokens. Duplicate rows are kept and other columns are dropped.
    """
    texts = spread(docs.select("doc_id", "source", "text"))
    return byte_bpe.round_trip(texts, read_vocabulary(spark)).select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == encode_utf8("text")).alias("round_trips"),
    )
