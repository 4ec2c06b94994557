"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Spark counts the n-grams of all training texts and derives the continuation counts of the lower
orders. A model consists of sorted arrays of n-gram hashes, queried by binary search. A text is
assigned the language with the lowest cross-entropy per character, and is rejected if that value is
unusually high for the language. Models too large to broadcast are stored in tables and joined with
the n-grams of the texts, which gives the same results.

Only lower-cased words are modelled. An n-gram hash bit-packs the hashes of its characters, so a
right shift gives the hash of its context and a bit mask gives the hash of any suffix.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.letters import (
    WORD_SEPARATOR,
    decoded,
    encode_letters,
    lengths_to_offsets,
)
from starsift.llm.rows import left_join_as_struct, encode_utf8, expand_struct
from starsift.scratch import SavedTable, ScratchSpace
from starsift.workers import Batches, make_arrow_udf, map_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# One in this many texts is held out of the trial models to calibrate the rejection thresholds.
_CALIBRATION_FOLDS = 10
# Below roughly this length, sampling noise affects a text's cross-entropy more than its style does.
_LENGTH_SMOOTHING_CHARS = 500
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)

RejectionThresholds = Mapping[str, tuple[float, float]]


@dataclass(frozen=True)
class NgramLevel:
    """One order of a model: P(char | context) = discounted / total + backoff * lower-order P."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """In-memory models: each language's ``levels``, from unigrams up, and rejection threshold.

    Each entry in ``limits`` is the median cross-entropy and the maximum excess for a long text.
    """

    order: int
    levels: Mapping[str, list[NgramLevel]]
    limits: RejectionThresholds = field(default_factory=dict)

    def probabilities(self, language: str, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        bits = _bits_per_char(self.order)
        probs = np.full(len(ngrams), 2.0**-bits)
        for length, level in enumerate(self.levels[language], 1):
            suffixes = ngrams & (1 << bits * length) - 1
            ngram_idx = _find_key_indices(level.grams, suffixes)
            context_idx = _find_key_indices(level.contexts, suffixes >> bits)
            discounted_probs = level.discounted[ngram_idx] / level.totals[context_idx]
            probs = discounted_probs + level.backoffs[context_idx] * probs
        return probs

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by language and text, and each text's character count."""
        ngrams, lengths = _extract_ngrams(texts, self.order)
        dict_encoded = pc.dictionary_encode(ngrams)
        unique_ngrams = dict_encoded.dictionary.to_numpy()
        ngram_idx = dict_encoded.indices.to_numpy().astype(np.intp)
        sort_idx = np.argsort(unique_ngrams)
        costs = np.empty(len(unique_ngrams))
        entropies = np.zeros((len(self.levels), len(texts)))
        non_empty = lengths > 0
        for row, language in zip(entropies, self.levels, strict=True):
            costs[sort_idx] = -np.log2(
                self.probabilities(language, unique_ngrams[sort_idx])
            )
            row[non_empty] = (
                np.add.reduceat(
                    costs[ngram_idx], lengths_to_offsets(lengths)[non_empty]
                )
                / lengths[non_empty]
            )
        return entropies, lengths

    def verdicts(self, texts: pa.Array) -> list[tuple]:
        strings = decoded(texts)
        return _verdicts(
            list(self.levels), self.limits, strings, *self.cross_entropies(strings)
        )


@dataclass(frozen=True)
class StoredModels:
    """Language models stored as tables, each keyed by ``language``, ``length`` and ``key``.

    ``grams`` has the ``discounted`` counts, and ``contexts`` has ``total`` and ``backoff``.
    """

    order: int
    languages: list[str]
    grams: DataFrame
    contexts: DataFrame
    limits: RejectionThresholds = field(default_factory=dict)

    def loaded(self) -> LanguageModels:
        """Collect the model tables into in-memory arrays on the driver."""
        tables = [df.toArrow().sort_by("key") for df in (self.grams, self.contexts)]
        levels = {}
        for language in self.languages:
            language_tables = [
                table.filter(pc.field("language") == language) for table in tables
            ]
            levels[language] = [
                _build_ngram_level(
                    *(
                        table.filter(pc.field("length") == length)
                        for table in language_tables
                    )
                )
                for length in range(1, self.order + 1)
            ]
        return LanguageModels(self.order, levels, self.limits)

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Compute P(last character | context) as ``chance`` for each ``gram`` and ``language``."""
        bits = _bits_per_char(self.order)
        language = F.explode(F.lit(self.languages)).alias("language")
        probs = ngrams.select("gram", language, F.lit(2.0**-bits).alias("chance"))
        prob_expr = (
            "zeroifnull(discounted / total) + ifnull(backoff, 1) * chance AS chance"
        )
        for length in range(1, self.order + 1):
            suffix = F.col("gram").bitwiseAND((1 << bits * length) - 1)
            for table, key in (
                (self.grams, suffix),
                (self.contexts, F.shiftright(suffix, bits)),
            ):
                level = table.filter(F.col("length") == length).drop("length")
                probs = probs.withColumn("key", key).join(
                    level, ["language", "key"], "left"
                )
            probs = probs.selectExpr("gram", "language", prob_expr)
        return probs

    def cross_entropies(self, scratch: ScratchSpace, docs: DataFrame) -> SavedTable:
        """Compute ``(digest, length, entropies)`` for each distinct ``text`` containing a word."""
        texts = docs.select("text").distinct().withColumn("digest", _hash_text("text"))
        counts = map_chunks(
            texts,
            partial(_count_ngrams_per_text, self.order),
            "digest binary, gram long, n int",
        )
        saved_counts = scratch.save(counts).rows
        # Decimal sums are order-independent, so identical models stay tied.
        cost = (-F.log2("chance")).cast("decimal(18, 14)").alias("cost")
        probs = self.probabilities(saved_counts.select("gram").distinct())
        costs = scratch.save(probs.select("gram", "language", cost))
        by_language = F.sort_array(F.collect_list(F.struct("language", "entropy")))
        return scratch.save(
            saved_counts.join(costs.lookup, "gram")
            .groupBy("digest", "language")
            .agg(
                F.sum("n").alias("length"),
                F.expr("double(sum(n * cost)) / sum(n) AS entropy"),
            )
            .groupBy("digest", "length")
            .agg(by_language["entropy"].alias("entropies"))
        )


Models = LanguageModels | StoredModels


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.01,
    max_ngrams: int = 4_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> Models:
    """Train one model per language on all rows with a language label and at least one word.

    Rejection thresholds are calibrated so that about ``false_rejection_rate`` of a language's
    unseen texts exceed them. A language with too few texts to measure that rate rejects nothing.

    No n-grams are pruned. Models with up to ``max_ngrams`` n-grams in total are broadcast, and
    larger ones are stored as tables in the shared folder, which is slower but gives the same
    results. Duplicate rows are counted each time. If no row is usable, the result contains no
    models and no error is raised.
    """
    require_at_least(1, order=order, max_ngrams=max_ngrams)
    if order > 7 or not 0 < false_rejection_rate < 1:
        raise ValueError(
            "order must be at most 7, and false_rejection_rate between 0 and 1"
        )
    labelled = (
        docs.select(F.col(lang_col).cast("string"), encode_utf8(text_col))
        .toDF("language", "text")
        .filter("language IS NOT NULL")
        .withColumn(
            "in_trial", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) != 0
        )
    )
    with ScratchSpace(docs.sparkSession, "language-id") as scratch:
        partial_counts = map_chunks(
            labelled,
            partial(_count_ngrams_per_language, order),
            "language string, gram long, n long, n_trial long",
        )
        counts = scratch.save(
            partial_counts.groupBy("language", "gram").agg(
                F.sum("n").alias("n"), F.sum("n_trial").alias("n_trial")
            )
        )
        ngrams = scratch.save(_with_lower_orders(counts.rows, order)).rows
        trial_ngrams = ngrams.withColumn("n", F.col("n_trial")).filter("n > 0")
        trial_models, _ = _build_smoothed_models(
            scratch, trial_ngrams, order, max_ngrams
        )
        thresholds = _calibrate_thresholds(
            labelled.filter("NOT in_trial"), trial_models, false_rejection_rate
        )
        models, tables = _build_smoothed_models(scratch, ngrams, order, max_ngrams)
        for table in tables:
            scratch.keep(table)
        return replace(models, limits=thresholds)


def identify_language(
    docs: DataFrame, models: Models, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based on the full text.

    ``lang_pred`` is the most likely known language, with ties broken by name, and ``score`` is its
    confidence from 0 to 1, normalised over the known languages. ``rejected`` means that the text
    fits even that language too poorly to trust the prediction. Null texts and texts without letters
    are labelled ``und`` with score 0 and rejected, as are all texts if there are no models.
    Duplicate rows are preserved. Other columns pass through unless a new one has the same name.
    """
    if isinstance(models, StoredModels):
        return _identify_by_joins(docs, models, encode_utf8(text_col))
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    predict_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: models_bc.value.verdicts(texts),
        _PREDICTION_SCHEMA,
    )
    return expand_struct(docs, predict_udf(encode_utf8(text_col)))


def _identify_by_joins(
    docs: DataFrame, models: StoredModels, text: Column
) -> DataFrame:
    languages = models.languages
    thresholds = models.limits

    def predict(rows: pa.StructArray) -> list[tuple]:
        texts, lengths, entropy_lists = rows.flatten()
        lengths = lengths.fill_null(0).to_numpy()
        entropies = np.zeros((len(rows), len(languages)))
        entropies[lengths > 0] = (
            entropy_lists.flatten().to_numpy().reshape(-1, len(languages))
        )
        return _verdicts(languages, thresholds, decoded(texts), entropies.T, lengths)

    with ScratchSpace(docs.sparkSession, "language-id") as scratch:
        entropy_table = scratch.keep(
            models.cross_entropies(scratch, docs.select(text.alias("text")))
        )
    docs, struct_col = left_join_as_struct(
        docs, [_hash_text(text)], entropy_table.lookup
    )
    predict_udf = make_arrow_udf(docs.sparkSession, predict, _PREDICTION_SCHEMA)
    features = F.struct(
        text.alias("text"), f"{struct_col}.length", f"{struct_col}.entropies"
    )
    return expand_struct(docs, predict_udf(features)).drop(struct_col)


def _verdicts(
    languages: list[str],
    thresholds: RejectionThresholds,
    texts: list[str],
    entropies: np.ndarray,
    lengths: np.ndarray,
) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, None, True)] * len(texts)
    if not languages:
        return predictions
    best_idx = entropies.argmin(axis=0)
    min_entropies = entropies.min(axis=0)
    # Characters in a text are highly correlated, so scale by the square root of the length.
    scores = 1 / np.exp2((min_entropies - entropies) * np.sqrt(lengths)).sum(axis=0)
    for i, text in enumerate(texts):
        if any(map(str.isalpha, text)):
            median, max_excess = thresholds.get(languages[best_idx[i]], (0.0, math.inf))
            rejected = (min_entropies[i] - median) * _length_scale_factor(
                lengths[i]
            ) > max_excess
            predictions[i] = (
                languages[best_idx[i]],
                scores[i],
                min_entropies[i],
                bool(rejected),
            )
    return predictions


def _hash_text(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _bits_per_char(order: int) -> int:
    return min(62 // order, 21)


def _length_scale_factor[Number: (float, Column)](length: Number) -> Number:
    return (length / (length + _LENGTH_SMOOTHING_CHARS)) ** 0.5


def _find_key_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in sorted ``keys``, or -1 (the trailing sentinel) if missing."""
    indices = np.searchsorted(keys, queries)
    return np.where(keys[indices] == queries, indices, -1)


def _extract_ngrams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract the n-gram ending at each character, left-padding each text with word separators."""
    bits = _bits_per_char(order)
    letters, lengths = encode_letters(texts)
    symbols = np.where(
        letters == WORD_SEPARATOR, WORD_SEPARATOR, letters % ((1 << bits) - 1) + 1
    ).astype(np.int64)
    ngrams = symbols.copy()
    for lag in range(1, order):
        ngrams[lag:] |= symbols[:-lag] << bits * lag
    for pos in range(order - 1):
        ngrams[lengths_to_offsets(lengths)[lengths > pos] + pos] &= (
            1 << bits * (pos + 1)
        ) - 1
    return ngrams, lengths


def _count_ngrams_per_language(order: int, batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        groups = pa.table(batch).group_by(["language", "in_trial"], use_threads=False)
        for group in groups.aggregate([("text", "list")]).to_struct_array():
            ngrams, _ = _extract_ngrams(decoded(group["text_list"].values), order)
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            language = pa.repeat(group["language"], len(unique_ngrams))
            yield language, unique_ngrams, counts, counts * group["in_trial"].as_py()


def _count_ngrams_per_text(order: int, batches: Batches) -> Iterator[tuple]:
    """Count the occurrences of each n-gram in each text."""
    for batch in batches:
        ngrams, lengths = _extract_ngrams(decoded(batch["text"]), order)
        unique_ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
        text_idx = np.repeat(np.arange(len(batch)), lengths)
        pair_keys, counts = np.unique(
            text_idx * len(unique_ngrams) + ngram_idx, return_counts=True
        )
        text_idx, ngram_idx = np.divmod(pair_keys, len(unique_ngrams))
        yield batch["digest"].take(text_idx), unique_ngrams[ngram_idx], counts


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding characters)."""
    levels = [counts.withColumn("length", F.lit(order))]
    for length in range(order - 1, 0, -1):
        suffix = (
            F.col("gram")
            .bitwiseAND((1 << _bits_per_char(order) * length) - 1)
            .alias("gram")
        )
        levels.append(
            levels[-1]
            .groupBy("language", suffix)
            .agg(
                F.count("*").alias("n"),
                F.count_if(F.col("n_trial") > 0).alias("n_trial"),
            )
            .withColumn("length", F.lit(length))
        )
    return reduce(DataFrame.unionByName, levels)


def _build_smoothed_models(
    scratch: ScratchSpace, ngrams: DataFrame, order: int, max_ngrams: int
) -> tuple[Models, list[SavedTable]]:
    """Return smoothed models for the counts, and their backing tables if too large for memory."""
    n = F.col("n")
    n_singletons, n_doubletons = (
        F.greatest(F.count_if(n == count), F.lit(1)) for count in (1, 2)
    )
    level_stats = scratch.save(
        ngrams.groupBy("language", "length").agg(
            (n_singletons / (n_singletons + 2 * n_doubletons)).alias("discount"),
            F.count("*").alias("n_grams"),
        ),
        n_grams=F.sum("n_grams"),
    )
    labels = level_stats.compact.select("language").distinct().head(MAX_LANGUAGES + 1)
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} language labels")
    languages = sorted(row.language for row in labels)

    ngrams = ngrams.join(level_stats.lookup, ["language", "length"])
    discounted = ngrams.selectExpr(
        "language", "length", "gram AS key", "n - discount AS discounted"
    )
    context_key = F.shiftright("gram", _bits_per_char(order)).alias("key")
    contexts = ngrams.groupBy("language", "length", context_key).agg(
        F.sum(n).alias("total"), F.expr("max(discount) * count(*) / sum(n) AS backoff")
    )
    if level_stats.totals["n_grams"] <= max_ngrams:
        return StoredModels(order, languages, discounted, contexts).loaded(), []
    tables = [scratch.save(df) for df in (discounted, contexts)]
    return StoredModels(order, languages, *(table.rows for table in tables)), tables


def _build_ngram_level(ngrams: pa.Table, contexts: pa.Table) -> NgramLevel:
    sentinel = np.iinfo(np.int64).max
    return NgramLevel(
        grams=np.append(ngrams["key"].to_numpy(), sentinel),
        discounted=np.append(ngrams["discounted"].to_numpy(), 0),
        contexts=np.append(contexts["key"].to_numpy(), sentinel),
        totals=np.append(contexts["total"].to_numpy(), 1),
        backoffs=np.append(contexts["backoff"].to_numpy(), 1),
    )


def _compute_true_language_entropies(
    scratch: ScratchSpace, docs: DataFrame, models: Models
) -> DataFrame:
    """Compute ``(language, entropy, length)`` for each text under its labelled language's model."""
    if isinstance(models, StoredModels):
        supported_docs = docs.filter(F.col("language").isin(models.languages))
        language_idx = F.array_position(
            F.lit(models.languages), F.col("language")
        ).cast("int")
        return (
            supported_docs.select("language", _hash_text("text").alias("digest"))
            .join(models.cross_entropies(scratch, supported_docs).lookup, "digest")
            .select(
                "language",
                F.element_at("entropies", language_idx).alias("entropy"),
                "length",
            )
        )
    models_bc = docs.sparkSession.sparkContext.broadcast(models)

    def score_batches(batches: Batches) -> Iterator[tuple]:
        languages = pa.array(list(models_bc.value.levels), pa.string())
        for batch in batches:
            if len(
                supported_docs := batch.filter(pc.is_in(batch["language"], languages))
            ):
                entropies, lengths = models_bc.value.cross_entropies(
                    decoded(supported_docs["text"])
                )
                language_idx = pc.index_in(
                    supported_docs["language"], languages
                ).to_numpy()
                yield supported_docs["language"], entropies[
                    language_idx, np.arange(len(supported_docs))
                ], lengths

    return map_chunks(
        docs, score_batches, "language string, entropy double, length long"
    )


def _calibrate_thresholds(
    holdout_docs: DataFrame, trial_models: Models, false_rejection_rate: float
) -> RejectionThresholds:
    """Compute each language's median held-out cross-entropy and an upper quantile of the excess."""
    with ScratchSpace(holdout_docs.sparkSession, "language-id") as scratch:
        entropies = _compute_true_language_entropies(
            scratch, holdout_docs, trial_models
        )
        # Deduplicate so that copies of a text count as a single observation.
        observations = scratch.save(entropies.filter("length > 0").distinct()).compact
        medians = (
            observations.groupBy("language")
            .agg(
                F.percentile_approx("entropy", 0.5).alias("usual"),
                F.count("*").alias("n_texts"),
            )
            .filter(F.col("n_texts") * false_rejection_rate >= 1)
        )
        excess = (F.col("entropy") - F.col("usual")) * _length_scale_factor(
            F.col("length")
        )
        thresholds = (
            observations.join(scratch.save(medians).lookup, "language")
            .groupBy("language", "usual")
            .agg(F.percentile_approx(excess, 1 - false_rejection_rate))
        )
        return {
            language: (median, max_excess)
            for language, median, max_excess in thresholds.collect()
        }
