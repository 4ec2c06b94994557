"""Topic modelling of review text using expectation maximisation (EM) over the full vocabulary.

Individual reviews are too short to capture word co-occurrence, so all reviews of a business form
one document. Each word is drawn either from a background distribution, given by corpus frequencies,
or from the business's topic mixture. The background distribution accounts for words common to all
businesses, so no frequency filtering is needed.

Words are hashed into a fixed number of slots. This bounds the model size and the row size of even
the most reviewed business as the vocabulary grows. Each iteration uses exact counts for all
businesses.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.operators.ranking import top_k_per_group
from starsift.operators.reviews import filter_not_null
from starsift.operators.words import count_words_per_business
from starsift.workers import Batches, map_chunks
from starsift.workspace import stage_table, tasks_sized_by_text

TOPIC_WORD = "topic_word"
BUSINESS_TOPIC = "business_topic"

_N_FEATURES = 1 << 20
_MIX_STEPS = 4
# Pseudocount added to every business-topic pair so that no topic gets stuck at zero probability.
_MIX_PRIOR = 0.1


@dataclass(frozen=True)
class _TopicModel:
    """The non-empty hash slots, ascending, with their total counts and per-topic probabilities."""

    slots: np.ndarray
    totals: np.ndarray
    shares: np.ndarray

    def explain(
        self, documents: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document topic mixtures, plus each term's slot index and expected topic counts."""
        slots, counts = (field.to_numpy() for field in documents.flatten().flatten())
        sizes = documents.value_lengths().to_numpy()
        slot_indices = np.searchsorted(self.slots, slots)
        term_probs = self.shares.take(slot_indices, axis=1)
        background_probs = self.totals[slot_indices] / self.totals.sum()
        mixtures = np.full((len(term_probs), len(documents)), 1 / len(term_probs))
        for _ in range(_MIX_STEPS):
            expected_counts = np.repeat(mixtures, sizes, axis=1)
            expected_counts *= term_probs
            expected_counts *= counts / (expected_counts.sum(axis=0) + background_probs)
            mixtures = (
                np.add.reduceat(expected_counts, np.cumsum(sizes) - sizes, axis=1)
                + _MIX_PRIOR
            )
            mixtures /= mixtures.sum(axis=0)
        return mixtures, slot_indices, expected_counts


def review_topics(
    reviews: DataFrame,
    stopwords: DataFrame,
    n_topics: int = 10,
    n_leading_words: int = 10,
    iterations: int = 15,
    seed: int = 7,
) -> DataFrame:
    """Fit a topic model and return ``(section, topic, item, rank, weight)`` rows.

    Section ``topic_word`` contains each topic's top words, ranked within the topic. Section
    ``business_topic`` contains each business's topic proportions, ranked within the business; the
    proportions sum to 1 and are uniform if its reviews have no words.
    """
    require_at_least(1, n_topics=n_topics, iterations=iterations)
    slot = F.pmod(F.hash("word"), F.lit(_N_FEATURES)).alias("slot")
    total = F.sum("n_occurrences").alias("n")
    with tasks_sized_by_text(reviews):
        word_counts = stage_table(
            count_words_per_business(reviews, stopwords).select("*", slot)
        )
        vocabulary = stage_table(word_counts.groupBy("word", "slot").agg(total))
        documents = stage_table(
            word_counts.groupBy("business_id", "slot")
            .agg(total)
            .groupBy("business_id")
            .agg(F.sort_array(F.collect_list(F.struct("slot", "n"))).alias("bag"))
        )
    uniform_mixture = F.array_repeat(F.lit(1 / n_topics), n_topics)
    businesses = (
        filter_not_null(reviews, "business_id").select("business_id").distinct()
    )
    slot_counts = vocabulary.groupBy("slot").sum("n").toArrow().sort_by("slot")
    if not len(slot_counts):
        return _build_business_topic_rows(businesses.withColumn("mix", uniform_mixture))

    slots, totals = (column.to_numpy() for column in slot_counts.columns)
    noise = np.random.default_rng(seed).exponential(size=(n_topics, len(slots)))
    model = _TopicModel(slots, totals, _normalise_rows(noise * totals))
    for _ in range(iterations):
        model = _run_em_step(model, documents)

    broadcast_model = reviews.sparkSession.sparkContext.broadcast(model)

    def compute_word_weights(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            slot_indices = np.searchsorted(
                broadcast_model.value.slots, batch["slot"].to_numpy()
            )
            slot_fractions = (
                batch["n"].to_numpy() / broadcast_model.value.totals[slot_indices]
            )
            for topic, term_probs in enumerate(broadcast_model.value.shares):
                yield np.full(len(batch), topic), batch["word"], term_probs[
                    slot_indices
                ] * slot_fractions

    def infer_mixtures(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield batch["business_id"], broadcast_model.value.explain(batch["bag"])[
                0
            ].T.tolist()

    weights = map_chunks(
        vocabulary, compute_word_weights, "topic int, item string, weight double"
    )
    top_words = top_k_per_group(
        weights, ["topic"], [F.desc("weight"), "item"], n_leading_words
    )
    mixtures = map_chunks(
        documents, infer_mixtures, "business_id string, mix array<double>"
    )
    mixtures = businesses.join(mixtures, "business_id", "left")
    business_rows = _build_business_topic_rows(
        mixtures.withColumn("mix", F.coalesce("mix", uniform_mixture))
    )
    return business_rows.unionByName(top_words.withColumn("section", F.lit(TOPIC_WORD)))


def _run_em_step(model: _TopicModel, documents: DataFrame) -> _TopicModel:
    """Run one EM iteration, pre-aggregating expected counts by topic and slot in each task."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def sum_expected_counts(batches: Batches) -> Iterator[tuple]:
        expected_counts = np.zeros_like(broadcast_model.value.shares)
        for batch in batches:
            _, slot_indices, batch_counts = broadcast_model.value.explain(batch["bag"])
            for topic_counts, increments in zip(
                expected_counts, batch_counts, strict=True
            ):
                np.add.at(topic_counts, slot_indices, increments)
        nonzero_indices = np.flatnonzero(expected_counts.any(axis=0))
        yield nonzero_indices, *expected_counts[:, nonzero_indices]

    topic_cols = [f"topic_{i}" for i in range(len(model.shares))]
    partial_counts = map_chunks(
        documents,
        sum_expected_counts,
        f"place long, {' double, '.join(topic_cols)} double",
    )
    slot_indices, *sums = (
        partial_counts.groupBy("place").sum(*topic_cols).toArrow().columns
    )
    broadcast_model.destroy()
    expected_counts = np.zeros_like(model.shares)
    expected_counts[:, slot_indices.to_numpy()] = [column.to_numpy() for column in sums]
    return replace(model, shares=_normalise_rows(expected_counts + 1e-12))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _build_business_topic_rows(mixtures: DataFrame) -> DataFrame:
    weights = F.arrays_zip(
        "mix", F.sequence(F.lit(0), F.size("mix") - 1).alias("topic")
    )
    return mixtures.select(
        "business_id", F.posexplode(F.sort_array(weights, asc=False))
    ).select(
        F.lit(BUSINESS_TOPIC).alias("section"),
        "col.topic",
        F.col("business_id").alias("item"),
        (F.col("pos") + 1).alias("rank"),
        F.col("col.mix").alias("weight"),
    )
