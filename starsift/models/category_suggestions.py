"""Suggest a category from a business's review texts with multinomial naive Bayes.

The model is a table with one row per word, so the vocabulary may be of any size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.categories import category_memberships
from starsift.operators.words import count_tokens, explode_tokens
from starsift.workspace import checkpoint, stage_table

UNCATEGORIZED = "uncategorized"
HELD_OUT = "held_out"
TRAINING = "training"

# Pseudocount added to each word, split across labels in proportion to their total token counts.
_SMOOTHING = 10.0


def suggest_categories(
    reviews: DataFrame,
    businesses: DataFrame,
    n_labels: int = 10,
    holdout_modulus: int = 5,
) -> DataFrame:
    """Return a ``predicted_category`` for each reviewed business that is uncategorized or held out.

    The labels are the ``n_labels`` largest categories. Categorized businesses are split by the
    first character of their id into a holdout set, for measuring accuracy, and a training set.
    The prediction is null only if no training business has any of the labels.
    """
    texts = reviews.filter(F.col("business_id") != "").select("business_id", "text")
    business_labels = stage_table(
        _label_businesses(texts, businesses, n_labels, holdout_modulus)
    )
    targets = business_labels.filter(F.col("kind") != TRAINING).select(
        "business_id", "kind"
    )
    examples = business_labels.filter(
        (F.col("kind") == TRAINING) & F.isnotnull("labels")
    )
    label_counts = dict(
        sorted(_explode_labels(examples).groupBy("label").count().collect())
    )
    if not label_counts:
        return targets.withColumn("predicted_category", F.lit(None).cast("string"))

    label_cols = {label: f"label_{index}" for index, label in enumerate(label_counts)}
    token_counts = _explode_labels(
        count_tokens(texts.join(examples, "business_id"), "labels")
    )
    log_likelihood_ratios = (
        explode_tokens(texts.join(targets, "business_id"), "business_id")
        .join(_compute_word_weights(token_counts, label_cols), "word")
        .groupBy("business_id")
        .agg(*(F.sum(name).alias(name) for name in label_cols.values()))
    )
    scores = (
        F.struct(
            math.log(label_counts[label]) + F.zeroifnull(name),
            F.lit(label).alias("label"),
        )
        for label, name in label_cols.items()
    )
    prediction = F.array_max(F.array(*scores))["label"].alias("predicted_category")
    return targets.join(log_likelihood_ratios, "business_id", "left").select(
        "business_id", "kind", prediction
    )


def _label_businesses(
    texts: DataFrame, businesses: DataFrame, n_labels: int, holdout_modulus: int
) -> DataFrame:
    """Return each reviewed business with its ``kind`` and comma-separated ``labels``, if any."""
    memberships = checkpoint(category_memberships(businesses))
    ranked_categories = (
        memberships.groupBy("category").count().orderBy(F.desc("count"), "category")
    )
    is_label = F.col("category").isin(
        [row.category for row in ranked_categories.limit(n_labels).collect()]
    )
    label_array = F.sort_array(F.collect_list(F.when(is_label, F.col("category"))))
    kind = (
        F.when(F.isnull("own"), UNCATEGORIZED)
        .when(F.ascii("business_id") % holdout_modulus == 0, HELD_OUT)
        .otherwise(TRAINING)
    )
    labels = F.when(F.size("own") > 0, F.array_join("own", ","))
    return (
        texts.select("business_id")
        .distinct()
        .join(
            memberships.groupBy("business_id").agg(label_array.alias("own")),
            "business_id",
            "left",
        )
        .select("business_id", kind.alias("kind"), labels.alias("labels"))
    )


def _explode_labels(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.explode(F.split("labels", ",")))


def _compute_word_weights(
    token_counts: DataFrame, label_cols: dict[str, str]
) -> DataFrame:
    """Return each ``word`` with one column per label: its log-likelihood ratio vs. all labels."""
    count = F.col("n_occurrences")
    label_aggs = (
        F.sum(F.when(F.col("label") == label, count).otherwise(0)).alias(name)
        for label, name in label_cols.items()
    )
    pivoted_counts = stage_table(
        token_counts.groupBy("word").agg(F.sum(count).alias("overall"), *label_aggs)
    )
    label_totals = [
        (total or 0) + 1
        for total in pivoted_counts.agg(*map(F.sum, label_cols.values())).first()
    ]
    weights = (
        F.log(
            (F.col(name) * (sum(label_totals) / total) + _SMOOTHING)
            / (F.col("overall") + _SMOOTHING)
        )
        for name, total in zip(label_cols.values(), label_totals, strict=True)
    )
    return pivoted_counts.select("word", *weights).toDF("word", *label_cols.values())
