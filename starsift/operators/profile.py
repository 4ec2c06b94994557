"""The review profile: five metrics computed in a single scan, without caching review text.

Each review is exploded into ``(section, item)`` rows: one for the total, one if it falls in the
selected year, one for its user and one per word. All five metrics are derived from the aggregated
counts of these rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.dates import in_year
from starsift.functions.text import split_on_spaces, words
from starsift.operators.ranking import top_k
from starsift.operators.stopwords import remove_stopwords
from starsift.workspace import checkpoint

# Profile section names, matching the keys in the JSON output.
TOTAL = "A"
IN_YEAR = "B"
DISTINCT_USERS = "C"
USERS = "D"
WORDS = "E"
SKIPPED = "skipped"


def review_profile(
    reviews: DataFrame, stopwords: DataFrame, year: int, m: int, n: int
) -> DataFrame:
    """Return the review profile as ``(section, rank, item, amount)`` rows.

    Sections A, B and C count all reviews, reviews in ``year`` and distinct users. D lists the
    ``m`` most active users and E the ``n`` most frequent words.
    """
    require_at_least(0, m=m, n=n)
    return summarize_aggregates(
        compute_profile_aggregates(reviews, year), stopwords, m, n
    )


def explode_profile_items(
    reviews: DataFrame, year: int, tokens: Column, usable: Column, **extras: Column
) -> DataFrame:
    """Explode each review into ``(section, item)`` rows, using ``tokens`` as the word items.

    A review that is not ``usable`` emits a ``skipped`` row instead. In both cases it also emits
    one row per entry in ``extras``, with the keyword as the section name.
    """
    null_item = F.lit(None).cast("string")
    base = F.concat(F.array(null_item, null_item, "user_id"), tokens)
    items = F.concat(
        F.array(*extras.values()), F.when(usable, base).otherwise(F.array(null_item))
    )
    exploded = reviews.withColumns(
        {"in_year": in_year("date", year), "is_usable": usable}
    ).select("*", F.posexplode_outer(items).alias("place", "item"))
    position = F.col("place") - len(extras)
    section = (
        F.when(position > 2, WORDS)
        .when(position != 0, F.get(F.lit([*extras, TOTAL, IN_YEAR, USERS]), "place"))
        .when(F.col("is_usable"), TOTAL)
        .otherwise(SKIPPED)
    )
    return exploded.filter((position != 1) | F.col("in_year")).withColumn(
        "section", section
    )


def compute_profile_aggregates(
    reviews: DataFrame, year: int, usable: Column | None = None
) -> DataFrame:
    """Aggregate the profile items of ``usable`` reviews, counting the rest as skipped."""
    usable = F.lit(True) if usable is None else usable
    return aggregate_profile_items(
        explode_profile_items(reviews, year, split_on_spaces("text"), usable)
    )


def aggregate_profile_items(profile_items: DataFrame, **measures: Column) -> DataFrame:
    """Count each ``(section, item)`` as ``amount``, and sum any additional ``measures``.

    ``n_users`` is the row's contribution to the distinct user count. Word items may be whole
    chunks of text: these are counted first, so only distinct chunks are tokenized.
    """
    items = F.when(F.col("section") == WORDS, words("item")).otherwise(F.array("item"))
    measures = {"amount": F.lit(1), **measures}
    aggregates = checkpoint(
        profile_items.groupBy("section", "item")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .withColumn("item", F.explode(items))
        .groupBy("section", "item")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return aggregates.withColumn("n_users", (F.col("section") == USERS).cast("bigint"))


def summarize_aggregates(
    counts: DataFrame, stopwords: DataFrame, m: int, n: int
) -> DataFrame:
    """Build the :func:`review_profile` output from aggregated item counts."""
    section = F.col("section")
    measures = {
        TOTAL: F.when(section == TOTAL, F.col("amount")),
        IN_YEAR: F.when(section == IN_YEAR, F.col("amount")),
        DISTINCT_USERS: F.col("n_users"),
    }
    totals = (
        counts.agg(
            *(
                F.zeroifnull(F.sum(value)).alias(name)
                for name, value in measures.items()
            )
        )
        .unpivot([], list(measures), "section", "amount")
        .select(
            section,
            F.lit(1).alias("rank"),
            F.lit(None).cast("string").alias("item"),
            "amount",
        )
    )
    order = [F.desc("amount"), "item"]
    top_users = top_k(counts.filter(section == USERS), order, m)
    top_words = top_k(
        remove_stopwords(counts.filter(section == WORDS), stopwords, "item"), order, n
    )
    return totals.unionByName(top_users.unionByName(top_words).select(*totals.columns))
