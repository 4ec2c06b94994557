"""Full-text search over reviews using a persisted inverted index and BM25 ranking."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import words
from starsift.operators.ranking import top_k_per_group
from starsift.operators.stopwords import remove_stopwords_from_lists
from starsift.operators.versions import deduplicate_by_precedence
from starsift.scratch import ScratchSpace
from starsift.sources.files import Files, safe_overwrite_writer
from starsift.workspace import stage_table, tasks_sized_by_text

# Standard BM25 parameters: k1 controls term frequency saturation and b length normalization.
_BM25_K1 = 1.2
_BM25_B = 0.75
_POSTINGS_SCHEMA = "word string, review_id string, length int, frequency bigint"


@dataclass(frozen=True)
class ReviewIndex:
    """An inverted index of reviews. Each posting stores the term frequency and review length.

    A review's postings are written by the task that reads it, so the build never shuffles them
    and frequent terms cause no skew. Each file covers a bounded amount of text and is sorted by
    term, which lets queries skip irrelevant Parquet pages.
    """

    spark: SparkSession
    folder: str

    def build(self, reviews: DataFrame, stopwords: DataFrame) -> None:
        """Index the latest version of each review, overwriting any existing index."""
        latest = deduplicate_by_precedence(
            reviews, "review_id", ("received_at", "text")
        )
        tokenized = latest.select("review_id", words("version.text").alias("words"))
        with ScratchSpace(self.spark, "word-lists") as scratch, tasks_sized_by_text(
            reviews
        ):
            review_tokens = remove_stopwords_from_lists(tokenized, stopwords)
            review_tokens = review_tokens.select(
                "review_id", F.sort_array("words").alias("words")
            )
            saved = scratch.save(review_tokens, n_words=F.sum(F.size("words")))
            postings = _postings(saved.rows).sortWithinPartitions("word")
            safe_overwrite_writer(postings, self._postings).parquet(self._postings)
        corpus_stats = {"n_reviews": saved.n_rows, **saved.totals}
        Files(self.spark).write_text(self._totals, json.dumps(corpus_stats))

    def search(self, queries: Sequence[str], k: int) -> DataFrame:
        """Return each query's top ``k`` reviews matching any term, with the total match count.

        Scores are compared to six decimal places, with ties broken by ``review_id``.
        """
        corpus_stats = json.loads(Files(self.spark).read_text(self._totals))
        queries_df = self.spark.createDataFrame(
            [(query,) for query in set(queries)], "search string"
        )
        terms = queries_df.select(
            "search", F.explode(F.array_distinct(words("search"))).alias("word")
        )
        postings = self.spark.read.schema(_POSTINGS_SCHEMA).parquet(self._postings)
        postings = postings.filter(
            F.col("word").isin([term.word for term in terms.collect()])
        )

        doc_freq = F.col("count")
        term_freq = F.col("frequency")
        idf = F.log(1 + (corpus_stats["n_reviews"] - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = F.col("length") * (
            corpus_stats["n_reviews"] / max(corpus_stats["n_words"], 1)
        )
        length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_length)
        score = F.sum(idf * (_BM25_K1 + 1) * term_freq / (term_freq + length_norm))
        # Both broadcast tables are small, with at most one row per query term.
        term_stats = F.broadcast(terms.join(postings.groupBy("word").count(), "word"))
        matches = stage_table(
            postings.join(term_stats, "word")
            .groupBy("search", "review_id")
            .agg(score.alias("score"))
        )
        match_counts = F.broadcast(
            matches.groupBy("search").agg(F.count("*").alias("n_matches"))
        )
        top_matches = top_k_per_group(
            matches, ["search"], [F.round("score", 6).desc(), "review_id"], k
        )
        return top_matches.select("search", "rank", "review_id", "score").join(
            match_counts, "search"
        )

    @property
    def _postings(self) -> str:
        return f"{self.folder}/postings"

    @property
    def _totals(self) -> str:
        return f"{self.folder}/totals.json"


def _postings(review_tokens: DataFrame) -> DataFrame:
    """Build postings by run-length encoding each review's sorted ``words`` array."""
    n_words = F.size("words")
    run_boundaries = F.filter(
        F.sequence(F.lit(0), n_words),
        lambda i: ~F.get("words", i).eqNullSafe(F.get("words", i - 1)),
    )
    term_freq = F.get("starts", F.col("pos") + 1) - F.col("col")
    return (
        review_tokens.withColumn("starts", run_boundaries)
        .select("*", F.posexplode_outer("starts"))
        .filter(F.col("col") < n_words)
        .select(F.get("words", "col"), "review_id", n_words, term_freq.cast("bigint"))
        .toDF("word", "review_id", "length", "frequency")
    )
