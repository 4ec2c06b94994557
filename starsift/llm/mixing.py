"""Resample corpus sources to target weights, with a cap on the epochs per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.rows import left_join_as_struct, expand_struct
from starsift.operators.ranking import rank_all, running_total
from starsift.scratch import SavedTable, ScratchSpace


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, with null last.
    """
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranked = rank_all(sources, [F.asc_nulls_last("source")])
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target``, and ``repetitions``.

    A budget of ``total_share`` times the corpus size is allocated in proportion to the
    ``(source, weight)`` rows. Each source is capped at ``max_epochs`` times its size, and the
    excess is redistributed by weight until no source exceeds its cap. If every source is capped,
    the mix falls short of the budget.

    Each document appears once per full epoch of its source. The remaining partial epoch takes
    documents in a pseudorandom order determined by ``seed`` while they fit, then the document that
    best closes the gap, with ties going to the earliest. Each source therefore ends up within half
    a document of its target, and the result is deterministic regardless of partitioning.

    Null is treated as a regular source. Sources with no words or no positive weight are not
    sampled. Null and empty texts have size 0. Rows with the same id and text are counted separately
    but sampled together. Other columns are preserved unless they share a name with an output
    column.
    """
    columns = id_col, text_col, source_col
    planned, plan_col = _with_mix_plan(
        docs, weights, total_share, max_epochs, seed, *columns
    )
    return expand_struct(planned, F.col(plan_col)).drop(plan_col)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as planned by :func:`plan_mix`."""
    columns = id_col, text_col, source_col
    planned, plan_col = _with_mix_plan(
        docs, weights, total_share, max_epochs, seed, *columns
    )
    copies = F.array_repeat(F.lit(True), F.col(plan_col)["repetitions"])
    return planned.withColumn(plan_col, F.explode(copies)).drop(plan_col)


def _with_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: int,
    seed: int,
    id_col: str,
    text_col: str,
    source_col: str,
) -> tuple[DataFrame, str]:
    """Add each row's mix plan as a struct column and return the DataFrame and column name."""
    require_at_least(1, max_epochs=max_epochs)
    require_at_least(0, total_share=total_share)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col(source_col).alias("source"))
    sample_key = F.xxhash64(F.lit(seed), id_col, text_col)
    with ScratchSpace(docs.sparkSession, "mixing") as scratch:
        sampling_units = scratch.save(
            docs.select(source_key, sample_key, word_count(text_col))
            .toDF("source", "draw", "size")
            .groupBy("source", "draw")
            .agg(F.sum("size").alias("size")),
            size=F.sum("size"),
        )
        source_weights = weights.groupBy(F.struct("source").alias("source")).agg(
            F.sum("weight").alias("weight")
        )
        sources = scratch.save(
            sampling_units.rows.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "source", "left")
            .withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            )
        )
        target = _compute_capped_target(
            sources.compact, total_share * sampling_units.totals["size"], max_epochs
        )
        quotas = scratch.keep(
            _compute_source_quotas(scratch, sampling_units.rows, sources, target)
        )

    joined, quota_col = left_join_as_struct(docs, [source_key], quotas.lookup)
    quota = F.col(quota_col)
    is_sampled = (sample_key <= quota["last_draw"]) | (
        sample_key == quota["closing_draw"]
    )
    plan = F.struct(
        word_count(text_col).alias("size"),
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        (quota["epochs"] + F.when(is_sampled, 1).otherwise(0))
        .cast("int")
        .alias("repetitions"),
    )
    return joined.withColumn(quota_col, plan), quota_col


def _compute_capped_target(
    sources: DataFrame, budget: float, max_epochs: int
) -> Column:
    """Compute each source's target size: its weight times a shared scale factor, up to its cap.

    Uses water-filling: the scale factor grows as the excess from capped sources is redistributed,
    until no more sources reach their cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (budget - capped_size) / uncapped_weight <= scale:
            return F.least(cap, weight * scale)
        scale = (budget - capped_size) / uncapped_weight


def _compute_source_quotas(
    scratch: ScratchSpace,
    sampling_units: DataFrame,
    sources: SavedTable,
    target: Column,
) -> SavedTable:
    """Compute each source's full ``epochs`` and the sample keys that define its partial epoch."""
    epochs = F.floor(target / F.greatest("source_size", F.lit(1)))
    remainder = (target - epochs * F.col("source_size")).alias("fraction")
    cumulative = running_total(
        sampling_units.filter("size > 0"),
        ["draw"],
        F.col("size"),
        "reached",
        ["source"],
    )
    cumulative = cumulative.join(sources.lookup.select("source", remainder), "source")
    cutoffs = scratch.save(
        cumulative.filter("reached <= fraction")
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"), F.max("reached").alias("filled"))
    )
    gap = F.col("fraction") - F.zeroifnull("filled")
    abs_error = F.abs(F.col("size") - gap)
    best_fits = (
        cumulative.join(cutoffs.lookup, "source", "left")
        .filter((F.col("reached") > F.col("fraction")) & (abs_error < gap))
        .groupBy("source")
        .agg(F.min(F.struct(abs_error, "draw"))["draw"].alias("closing_draw"))
    )
    return scratch.save(
        sources.rows.select(
            "source", "source_size", target.alias("target"), epochs.alias("epochs")
        )
        .join(cutoffs.lookup, "source", "left")
        .join(best_fits, "source", "left")
    )
