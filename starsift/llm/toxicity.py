"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts.

No negative labels are required. Given the fraction of toxic text (the class prior), the risk on
clean text is estimated as the risk on unlabelled text minus the toxic contribution. A flexible
model can overfit and drive that estimate below zero, so training reverses its gradient whenever it
is negative (non-negative positive-unlabelled learning; Kiryo et al., 2017).

The model is linear over hashed words and word prefixes. Features are selected by document
frequency, keeping those that are far more common in toxic texts. Term frequencies are square-root
scaled, and a long text gets the maximum score of its overlapping windows, so a toxic passage is
not diluted by document length or by the clean text around it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.hashes import distinct, mix64
from starsift.llm.letters import (
    WORD_SEPARATOR,
    decoded,
    encode_letters,
    lengths_to_offsets,
)
from starsift.llm.rows import encode_utf8
from starsift.workers import Batches, make_arrow_udf, map_chunks, pieces

# Features are hashed to this many bits, which bounds every table collected to the driver.
_FEATURE_HASH_BITS = 22
_N_FEATURES = 1 << _FEATURE_HASH_BITS
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_POSITION_MULTIPLIERS = mix64(np.arange(1, 257, dtype=np.uint64))
# Hashing uses dozens of bytes of memory per letter, so limit how much text is processed at once.
_HASH_BATCH_BYTES = 1 << 17

# A selected feature must be this many times as common in toxic as in clean texts, with a G
# statistic that is significant at p = 0.001.
_MIN_FEATURE_LIFT = 8
_MIN_G_STATISTIC = 10.83

# Longer texts are scored in windows of at most this many words, which overlap by half.
_WINDOW_WORDS = 2000

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.05
# Regularisation strength relative to one toxic example, so it weakens as examples are added.
_SHRINKAGE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted feature ids (``cues``), their ``weights``, and the ``bias``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        feature_mask = _build_feature_mask(self.cues)
        max_logits = []
        for chunk in pieces(texts, _HASH_BATCH_BYTES):
            hits, n_windows = _Hits.find_by_window(chunk, self.cues, feature_mask)
            max_logits.append(
                np.maximum.reduceat(
                    hits.times(self.weights), lengths_to_offsets(n_windows)
                )
            )
        return _sigmoid(np.concatenate(max_logits) + self.bias)


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 50_000,
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on confirmed ``toxic`` texts and ``unlabelled`` texts.

    ``prior`` is the fraction of unlabelled texts that are toxic. Features are selected from counts
    over both full inputs. Weights are fitted on at most ``max_examples`` distinct texts from each,
    sampled deterministically by hash. Null texts are ignored. If either input is empty or no
    feature is selected, every text gets the prior as its score.
    """
    require_at_least(1, max_examples=max_examples)
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must be between 0 and 1, got {prior}")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    toxic, unlabelled = (
        df.filter(F.isnotnull(text_col)).select(encode_utf8(text_col).alias("text"))
        for df in (toxic, unlabelled)
    )
    # Deduplicate so that a text confirmed many times counts only once in feature selection.
    features = _select_features(toxic.distinct(), unlabelled, prior)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), float(np.log(prior / (1 - prior))))
    examples = (
        _sample_feature_hits(texts, features, max_examples)
        for texts in (toxic, unlabelled)
    )
    return ToxicityModel(features, *_minimise_risk(*examples, prior, len(features)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a score from 0 to 1 for each whole text; higher means more likely toxic.

    Null, empty and wordless texts match no features and get the model's lowest score. Rows are
    scored independently, so duplicates are preserved. An existing ``score_col`` is overwritten;
    other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.scores(texts), "double"
    )
    return docs.withColumn(score_col, score_udf(encode_utf8(text_col)))


@dataclass(frozen=True)
class _Hits:
    """A sparse text-by-feature matrix. Each value is its strength times its text's scale."""

    texts: np.ndarray
    cues: np.ndarray
    scales: np.ndarray
    strengths: np.ndarray | float = 1.0

    @classmethod
    def tally(
        cls,
        text_indices: np.ndarray,
        feature_ids: np.ndarray,
        n_words: np.ndarray,
        features: np.ndarray,
    ) -> "_Hits":
        pairs, counts = np.unique(
            text_indices << _FEATURE_HASH_BITS | feature_ids, return_counts=True
        )
        col_indices = np.searchsorted(features, pairs & _N_FEATURES - 1)
        # Normalise by length, since long texts match some features by chance. Frequent matches
        # offset the penalty, as length and term frequency are both square-root scaled.
        return cls(
            pairs >> _FEATURE_HASH_BITS,
            col_indices,
            np.sqrt(300 / (n_words + 75)),
            np.sqrt(counts),
        )

    @classmethod
    def find(
        cls, texts: pa.Array, features: np.ndarray, feature_mask: np.ndarray
    ) -> "_Hits":
        word_indices, feature_ids, n_words = _extract_features(texts, feature_mask)
        return cls.tally(
            _word_to_text_indices(n_words)[word_indices], feature_ids, n_words, features
        )

    @classmethod
    def find_by_window(
        cls, texts: pa.Array, features: np.ndarray, feature_mask: np.ndarray
    ) -> tuple["_Hits", np.ndarray]:
        """Return a feature matrix with one row per window, and the window count of each text.

        Each text is split into at least two equal segments, and each adjacent pair forms a window.
        """
        word_indices, feature_ids, n_words = _extract_features(texts, feature_mask)
        n_segments = np.maximum(-(-2 * n_words // _WINDOW_WORDS), 2)
        text_indices = _word_to_text_indices(n_words)[word_indices]
        n_windows = n_segments - 1
        segments = (
            (word_indices - lengths_to_offsets(n_words)[text_indices])
            * n_segments[text_indices]
            // n_words[text_indices]
        )
        window_ids = lengths_to_offsets(n_windows)[text_indices] + segments
        starts_window = segments < n_windows[text_indices]
        ends_window = segments > 0
        row_indices = np.append(window_ids[starts_window], window_ids[ends_window] - 1)
        lengths = np.repeat(2 * n_words / n_segments, n_windows)
        return (
            cls.tally(
                row_indices,
                np.append(feature_ids[starts_window], feature_ids[ends_window]),
                lengths,
                features,
            ),
            n_windows,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        contributions = weights[self.cues] * self.strengths
        return np.bincount(self.texts, contributions, len(self.scales)) * self.scales

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient for ``parameters`` (weights, then the bias)."""
        scores = _sigmoid(self.times(parameters) + parameters[-1])
        logit_gradient = scores * (1 - scores) / len(scores)
        hit_gradient = (logit_gradient * self.scales)[self.texts] * self.strengths
        weight_gradient = np.bincount(self.cues, hit_gradient, len(parameters) - 1)
        return scores.mean(), np.append(weight_gradient, logit_gradient.sum())


def _build_feature_mask(feature_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask over the hashed feature space that is true at ``feature_ids``."""
    mask = np.zeros(_N_FEATURES, bool)
    mask[feature_ids] = True
    return mask


def _word_to_text_indices(n_words: np.ndarray) -> np.ndarray:
    """Return the index of the text that each word belongs to."""
    return np.repeat(np.arange(len(n_words)), n_words)


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word indices and feature ids matching the mask, and each text's word count."""
    letters, lengths = encode_letters(decoded(texts))
    ends = np.flatnonzero(letters == WORD_SEPARATOR) + 1
    word_lengths = np.diff(ends, prepend=0)
    starts = ends - word_lengths
    n_words = np.diff(np.searchsorted(ends, np.cumsum(lengths), "right"), prepend=0)
    # Hashes are sums over letters, so one cumulative sum gives the hashes of all words and stems.
    # A whole word includes its separator, which distinguishes it from a stem of the same letters.
    positions = (np.arange(len(letters)) - np.repeat(starts, word_lengths)).astype(
        np.uint8
    )
    prefix_sums = np.cumulative_sum(
        (letters + 1) * _POSITION_MULTIPLIERS[positions], include_initial=True
    )
    pairs = []
    for prefix_length in (word_lengths, *_STEM_LENGTHS):
        word_indices = np.flatnonzero(word_lengths >= prefix_length)
        hashes = mix64(
            prefix_sums[(starts + prefix_length)[word_indices]]
            - prefix_sums[starts[word_indices]]
        )
        feature_ids = (hashes >> 64 - _FEATURE_HASH_BITS).astype(np.int64)
        pairs.append(
            (word_indices << _FEATURE_HASH_BITS | feature_ids)[
                feature_mask[feature_ids]
            ]
        )
    matches = np.concatenate(pairs)
    return matches >> _FEATURE_HASH_BITS, matches & _N_FEATURES - 1, n_words


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from pieces(batch, _HASH_BATCH_BYTES)


def _count_document_frequencies(
    texts: DataFrame, feature_mask: np.ndarray, at_least: int
) -> list[np.ndarray]:
    """Return sorted ids and document counts of features in the mask found in ``at_least`` texts.

    Every text also counts towards a sentinel id past the feature range, so the last count is the
    total number of texts.
    """
    packed_mask = np.packbits(feature_mask)

    def count_features(batches: Batches) -> Iterator[tuple]:
        mask = np.unpackbits(packed_mask).view(bool)
        counts = np.zeros(_N_FEATURES + 1, np.uint32)
        for batch in _split_batches(batches):
            word_indices, feature_ids, n_words = _extract_features(batch["text"], mask)
            pairs = distinct(
                _word_to_text_indices(n_words)[word_indices] << _FEATURE_HASH_BITS
                | feature_ids
            )
            np.add.at(counts, pairs & _N_FEATURES - 1, np.uint32(1))
            counts[_N_FEATURES] += len(batch)
        feature_ids = np.flatnonzero(counts)
        yield feature_ids, counts[feature_ids]

    totals = (
        map_chunks(texts, count_features, "slot long, n long").groupBy("slot").sum("n")
    )
    frequencies = (
        totals.toDF("slot", "n")
        .filter(F.col("n") >= at_least)
        .toArrow()
        .sort_by("slot")
    )
    return [column.to_numpy() for column in frequencies.columns]


def _select_features(
    toxic: DataFrame, unlabelled: DataFrame, prior: float
) -> np.ndarray:
    feature_ids, toxic_counts = _count_document_frequencies(
        toxic, np.ones(_N_FEATURES, bool), at_least=2
    )
    seen_ids, seen_counts = _count_document_frequencies(
        unlabelled, _build_feature_mask(feature_ids[:-1]), at_least=1
    )
    if not len(feature_ids) or not len(seen_ids):
        return feature_ids[:0]
    unlabelled_counts = np.ones_like(toxic_counts)
    unlabelled_counts[np.searchsorted(feature_ids, seen_ids)] = seen_counts
    feature_ids = feature_ids[:-1]
    n_toxic = toxic_counts[-1]
    toxic_rate, overall_rate = (
        counts[:-1] / counts[-1] for counts in (toxic_counts, unlabelled_counts)
    )
    clean_rate = (overall_rate - prior * toxic_rate) / (1 - prior)
    divergence = (
        toxic_rate * np.log(toxic_rate / overall_rate) - toxic_rate + overall_rate
    )
    return feature_ids[
        (toxic_rate >= _MIN_FEATURE_LIFT * clean_rate)
        & (2 * n_toxic * divergence >= _MIN_G_STATISTIC)
    ]


def _sample_feature_hits(
    texts: DataFrame, features: np.ndarray, max_examples: int
) -> _Hits:
    """Return the feature matrix of up to ``max_examples`` distinct texts with the lowest hashes."""

    def extract_hits(batches: Batches) -> Iterator[tuple]:
        feature_mask = _build_feature_mask(features)
        for batch in _split_batches(batches):
            hits = _Hits.find(batch["text"], features, feature_mask)
            offsets = np.searchsorted(hits.texts, np.arange(len(batch) + 1))
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (hits.cues, hits.strengths)
            )
            yield batch["lot"], hits.scales, *list_arrays

    hashed = texts.withColumn("lot", F.xxhash64("text"))
    sample_hashes = hashed.select("lot").distinct().orderBy("lot").limit(max_examples)
    sample = hashed.filter(F.col("lot") <= sample_hashes.agg(F.max("lot")).first()[0])
    schema = "lot long, scale double, cues array<int>, strengths array<double>"
    table = (
        map_chunks(sample, extract_hits, schema)
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )
    feature_lists = table["cues"].combine_chunks()
    text_indices = feature_lists.value_parent_indices().to_numpy()
    col_indices = feature_lists.flatten().to_numpy().astype(np.int64)
    strengths = table["strengths"].combine_chunks().flatten().to_numpy()
    return _Hits(text_indices, col_indices, table["scale"].to_numpy(), strengths)


def _minimise_risk(
    toxic: _Hits, unlabelled: _Hits, prior: float, n_features: int
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with Adam, using the sigmoid loss.

    Weights are constrained to be non-negative and regularised towards their mean, so a rare
    feature retains weight even if it only co-occurs with stronger ones.
    """
    parameters = np.append(np.ones(n_features), -3.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    weights = parameters[:-1]
    reg_strength = _SHRINKAGE * prior / len(toxic.scales)
    for step in range(1, _TRAINING_STEPS + 1):
        toxic_score, toxic_gradient = toxic.mean_score(parameters)
        unlabelled_score, unlabelled_gradient = unlabelled.mean_score(parameters)
        clean_risk = unlabelled_score - prior * toxic_score
        clean_gradient = unlabelled_gradient - prior * toxic_gradient
        gradient = (
            clean_gradient - prior * toxic_gradient
            if clean_risk >= 0
            else -clean_gradient
        )
        gradient[:-1] += reg_strength * (weights - weights.mean())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        parameters -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
