"""Queries that run each operator on a full table from a data folder, using production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import byte_bpe, mixing, warc
from starsift.llm.language_id import fit_language_models, identify_language
from starsift.llm.line_dedup import dedup_lines
from starsift.llm.near_dedup import cluster_near_duplicates
from starsift.llm.passage_dedup import remove_repeated_passages
from starsift.llm.quality_rules import clean_lines
from starsift.llm.rows import encode_utf8
from starsift.llm.top_k_search import quantise, top_inner_products
from starsift.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starsift.scratch import ScratchSpace
from starsift.sources.tables import Tables
from starsift.workspace import new_folder, spread

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
QUANTISATION_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read the given columns of a table (default: all), with enough partitions to use all cores."""
    df = spark.read.parquet(Tables(spark, folder).path(name))
    return spread(df.select(*columns or "*"))


def read_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> byte_bpe.Vocabulary:
    """Load the multilingual vocabulary from a local folder (default: ``$TOKENIZER_DIR``)."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).resolve()
    return byte_bpe.Vocabulary.read(spark, f"file:{path}")


def train_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, holding out a third of the ids.

    Documents labelled toxic are the positive examples. Other labels only affect the class prior.
    """
    labels = spark.read.parquet(Tables(spark, folder).path("labels"))
    train_labels = labels.filter(~_is_toxicity_holdout() & F.isnotnull("toxic"))
    train_docs = docs.select("doc_id", "text").filter(~_is_toxicity_holdout())
    with ScratchSpace(spark, "toxicity") as scratch:
        doc_labels = train_labels.groupBy("doc_id").agg(
            F.bool_or(F.col("toxic") == 1).alias("is_toxic")
        )
        saved_labels = scratch.save(doc_labels, n_toxic=F.count_if("is_toxic"))
        toxic_docs = scratch.save(
            train_docs.join(saved_labels.lookup.filter("is_toxic"), "doc_id", "semi")
        )
        prior = saved_labels.totals["n_toxic"] / max(saved_labels.n_rows, 1)
        return fit_toxicity(toxic_docs.rows, train_docs, prior)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from every document."""
    docs = spark.read.parquet(Tables(spark, folder).path("documents"))
    return dedup_lines(docs.select("doc_id", "text"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, holding out a fifth of them from training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    is_holdout = _assign_fold(5).eqNullSafe(0)
    models = fit_language_models(docs.filter(~is_holdout))
    unlabelled = docs.select("doc_id", is_holdout.alias("held_out"), "text")
    return identify_language(unlabelled, models).drop("text")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, holding out a third of them from training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return score_toxicity(docs, train_toxicity(spark, docs, folder)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding").select(
        "vec_id", quantise("embedding", QUANTISATION_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(queries, vectors, N_NEIGHBOURS)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make them splittable, and read back the page metadata."""
    normalised_dir = new_folder(spark, "archives")
    with ScratchSpace(spark, "archives") as scratch:
        monolithic_dir = scratch.folder()
        warc.write_archives(read_table(spark, folder, "pages"), monolithic_dir)
        warc.normalise_archives(spark, monolithic_dir, normalised_dir)
    return warc.read_pages(spark, normalised_dir).drop("url", "payload")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line cleaning."""
    cleaned = clean_lines(read_table(spark, folder, "documents", "doc_id", "text"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return cleaned.select("doc_id", *count_cols, "base_failed", "kept", "lost_share")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_bpe.round_trip(docs, read_vocabulary(spark)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "source")
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    n_sampled_words = (F.col("size") * F.col("repetitions")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "repetitions"
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and return per-document statistics."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents", "doc_id", "text")
    )
    n_bytes = F.length(encode_utf8("text")).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates, and whether it is the one that stays."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents", "doc_id", "text")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3).eqNullSafe(1)


TOP_K_SEARCH_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({QUANTISATION_SCALE} * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % {QUERY_SAMPLE_INTERVAL} = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= {N_NEIGHBOURS}
"""

NEAR_DEDUP_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda n: array_to_string(words[n : n + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(target) AS component_id,
       doc_id = min(target) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
