"""Generate the profile, category and busy-business JSON reports from raw JSON Lines exports.

Each report validates only the fields it uses, so a line rejected by one may be valid for another.
In strict mode the first invalid line fails the run before anything is written; otherwise invalid
lines are skipped. They are counted as an extra group in the report's own aggregation, which avoids
a second scan and, unlike an accumulator, stays exact when tasks are retried.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.arguments import require_at_least, require_one_of
from starsift.functions.stars import ROUNDING_MODES
from starsift.functions.text import split_on_spaces
from starsift.operators import profile
from starsift.operators.busy import (
    BusyBusinesses,
    busy_business_report,
    build_report_from_counts,
)
from starsift.operators.categories import average_by_category, report_top_categories
from starsift.operators.partitioning import (
    DEFAULT_STRATEGY,
    validate_strategy,
    partition_count,
    partition_default,
    repartition_counts,
)
from starsift.sources.documents import write_report
from starsift.sources.exports import BUSINESS_ID, CATEGORIES, DATE, STARS, TEXT, USER_ID
from starsift.sources.files import Files
from starsift.sources.lines import read_lines, read_stopwords
from starsift.sources.records import Field, is_valid_record, parse_lines
from starsift.workspace import checkpoint, spread

logger = logging.getLogger(__name__)

PROFILE = "profile"
CATEGORY_RANKING = "categories"
BUSY = "busy"
REVIEW_FIELDS_USED = {
    PROFILE: (USER_ID, DATE, TEXT),
    CATEGORY_RANKING: (BUSINESS_ID, STARS),
    BUSY: (BUSINESS_ID,),
}
LISTING_FIELDS = (BUSINESS_ID, CATEGORIES)
_INPUT_SPLITS = "splits"


@dataclass(frozen=True)
class Report:
    """A computed report with its result DataFrame, JSON content and skipped line count."""

    rows: DataFrame
    n_bad_lines: int
    fields: dict[str, object]
    long_list: DataFrame | None = None

    def write(self, path: str) -> "Report":
        """Write the report as JSON, overwriting ``path``."""
        write_report(self.rows.sparkSession, path, self.fields, self.long_list)
        logger.info("wrote %s, skipping %d bad lines", path, self.n_bad_lines)
        return self


def run_review_profile(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    stopword_path: str,
    year: int,
    m: int,
    n: int,
    *,
    strict: bool = True,
) -> Report:
    """Write the review profile.

    The output contains the counts ``A`` (reviews), ``B`` (reviews in ``year``) and ``C`` (distinct
    users), the top ``m`` ``[user, count]`` pairs in ``D`` and the top ``n`` words in ``E``.
    """
    require_at_least(0, m=m, n=n)
    reviews = _parse_input(spark, review_path, REVIEW_FIELDS_USED[PROFILE])
    aggregates = profile.compute_profile_aggregates(
        reviews, year, is_valid_record(REVIEW_FIELDS_USED[PROFILE], strict)
    )
    return _build_profile_report(aggregates, stopword_path, m, n).write(output_path)


def run_category_ranking(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    n: int,
    *,
    strict: bool = True,
    rounding: str = "binary",
    include_unreviewed: bool = False,
) -> Report:
    """Write the top ``n`` categories to ``result`` as ``[category, mean]`` pairs in rank order."""
    require_at_least(0, n=n)
    require_one_of(ROUNDING_MODES, rounding=rounding)
    reviews = _parse_input(spark, review_path, REVIEW_FIELDS_USED[CATEGORY_RANKING])
    totals = checkpoint(
        reviews.groupBy(
            _business_id_if_valid(REVIEW_FIELDS_USED[CATEGORY_RANKING], strict)
        ).agg(F.sum("stars").alias("stars_sum"), F.count("*").alias("n_reviews"))
    )
    report = _build_category_ranking_report(
        totals, business_path, n, strict, rounding, include_unreviewed
    )
    return report.write(output_path)


def run_busy_businesses(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    partition_type: str,
    num_partitions: int | None,
    n: int,
    *,
    strict: bool = True,
) -> Report:
    """Write the businesses with more than ``n`` reviews and the reviews' partition layout.

    The output contains ``n_partitions``, ``n_items`` (review count per partition) and ``result``
    (``[business, count]`` pairs sorted by business ID).
    """
    validate_strategy(partition_type, num_partitions)
    reviews = _parse_input(
        spark, review_path, REVIEW_FIELDS_USED[BUSY], partition_type == DEFAULT_STRATEGY
    )
    key = _business_id_if_valid(REVIEW_FIELDS_USED[BUSY], strict)
    keys = _validate_partition_keys(reviews, partition_type).select(key)
    result = busy_business_report(keys, n, partition_type, num_partitions)
    return _build_busy_businesses_report(result).write(output_path)


@dataclass(frozen=True)
class ReportParameters:
    """Parameters for all three reports."""

    year: int
    top_users: int = 10
    top_words: int = 10
    top_categories: int = 10
    busy_over: int = 10
    partition_type: str = "first_last"
    num_partitions: int = 12

    def __post_init__(self) -> None:
        require_at_least(0, top_users=self.top_users, top_words=self.top_words)
        require_at_least(0, top_categories=self.top_categories)
        validate_strategy(self.partition_type, self.num_partitions)


def run_all_reports(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    stopword_path: str,
    output_folder: str,
    parameters: ReportParameters,
    *,
    strict: bool = True,
) -> dict[str, str]:
    """Write any reports missing from ``output_folder`` and return all paths keyed by report name.

    Reports are written atomically, so rerunning an interrupted job generates only the missing
    ones; use a new folder when inputs or parameters change. The reviews are read and parsed
    once into a small aggregate table from which each report is derived.
    """
    paths = {
        name: f"{output_folder.rstrip('/')}/{name}.json" for name in REVIEW_FIELDS_USED
    }
    missing = [name for name, path in paths.items() if not Files(spark).exists(path)]
    if not missing:
        return paths
    strategy = parameters.partition_type
    n_partitions = parameters.num_partitions
    fields = (*REVIEW_FIELDS_USED[PROFILE], *REVIEW_FIELDS_USED[CATEGORY_RANKING])
    reviews = _parse_input(
        spark, review_path, fields, keep_splits=strategy == DEFAULT_STRATEGY
    )
    aggregates = _compute_report_aggregates(reviews, missing, parameters, strict)

    def select_section(name: str, *columns: str) -> DataFrame:
        return aggregates.filter(F.col("section") == name).selectExpr(*columns)

    count_exprs = ("item AS business_id", "amount AS n_reviews")
    if PROFILE in missing:
        limits = parameters.top_users, parameters.top_words
        _build_profile_report(aggregates, stopword_path, *limits).write(paths[PROFILE])
    if CATEGORY_RANKING in missing:
        totals = select_section(CATEGORY_RANKING, *count_exprs, "stars_sum")
        report = _build_category_ranking_report(
            totals, business_path, parameters.top_categories, strict
        )
        report.write(paths[CATEGORY_RANKING])
    if BUSY in missing:
        if strategy == DEFAULT_STRATEGY:
            partition_sizes = select_section(
                _INPUT_SPLITS, "int(item) AS partition_id", "amount AS n_items"
            ).dropna()
            n_partitions = partition_count(reviews)
        else:
            partition_sizes = repartition_counts(
                select_section(BUSY, *count_exprs), strategy, n_partitions
            )
        result = build_report_from_counts(
            select_section(BUSY, *count_exprs),
            partition_sizes,
            parameters.busy_over,
            n_partitions,
        )
        _build_busy_businesses_report(result).write(paths[BUSY])
    return paths


def _compute_report_aggregates(
    reviews: DataFrame,
    report_names: Sequence[str],
    parameters: ReportParameters,
    strict: bool,
) -> DataFrame:
    """Compute the profile aggregates, with extra sections for the other requested reports."""
    include_in_profile = (
        is_valid_record(REVIEW_FIELDS_USED[PROFILE], strict)
        if PROFILE in report_names
        else F.lit(False)
    )
    extra_sections = {}
    if CATEGORY_RANKING in report_names:
        rated_business_id = _business_id_if_valid(
            REVIEW_FIELDS_USED[CATEGORY_RANKING], strict
        )
        reviews, extra_sections[CATEGORY_RANKING] = reviews.withColumn(
            "rated", rated_business_id
        ), F.col("rated")
    if BUSY in report_names:
        reviews = _validate_partition_keys(reviews, parameters.partition_type)
        extra_sections[BUSY] = _business_id_if_valid(REVIEW_FIELDS_USED[BUSY], strict)
        if parameters.partition_type == DEFAULT_STRATEGY:
            reviews = partition_default(reviews)
            split_id = F.col("partition_id").cast("string")
            extra_sections[_INPUT_SPLITS] = F.when(
                extra_sections[BUSY].isNotNull(), split_id
            )
    items = profile.explode_profile_items(
        reviews,
        parameters.year,
        split_on_spaces("text"),
        include_in_profile,
        **extra_sections,
    )
    return profile.aggregate_profile_items(items, stars_sum=F.col("stars"))


def _build_profile_report(
    aggregates: DataFrame, stopword_path: str, m: int, n: int
) -> Report:
    stopwords = read_stopwords(aggregates.sparkSession, stopword_path)
    summary = checkpoint(profile.summarize_aggregates(aggregates, stopwords, m, n))
    rows = sorted(summary.collect(), key=lambda row: (row.section, row.rank))
    rankings = {
        profile.USERS: [
            [row.item, row.amount] for row in rows if row.section == profile.USERS
        ],
        profile.WORDS: [row.item for row in rows if row.section == profile.WORDS],
    }
    counts = {row.section: row.amount for row in rows if row.section not in rankings}
    skipped = aggregates.filter(F.col("section") == profile.SKIPPED).select("amount")
    return Report(summary, _collect_count(skipped), counts | rankings)


def _build_category_ranking_report(
    totals: DataFrame,
    business_path: str,
    n: int,
    strict: bool,
    rounding: str = "binary",
    include_unreviewed: bool = False,
) -> Report:
    businesses = _parse_input(totals.sparkSession, business_path, LISTING_FIELDS)
    listings = checkpoint(
        businesses.select(_business_id_if_valid(LISTING_FIELDS, strict), "categories")
    )
    is_invalid = F.isnull("business_id")
    averages = average_by_category(
        totals, listings.filter(~is_invalid), include_unreviewed
    )
    top_categories = checkpoint(report_top_categories(averages, n, rounding))
    rows = sorted(top_categories.collect(), key=lambda row: row.rank)
    n_invalid = (
        _collect_count(totals.filter(is_invalid).select("n_reviews"))
        + listings.filter(is_invalid).count()
    )
    return Report(
        top_categories,
        n_invalid,
        {"result": [[row.category, row.avg_stars] for row in rows]},
    )


def _validate_partition_keys(reviews: DataFrame, partition_type: str) -> DataFrame:
    """Flag empty business IDs as invalid, but only under a custom partitioning strategy."""
    if partition_type == DEFAULT_STRATEGY:
        return reviews
    error = F.when(F.col("business_id") == "", "empty").otherwise(
        F.col(BUSINESS_ID.fault)
    )
    return reviews.withColumn(BUSINESS_ID.fault, error)


def _build_busy_businesses_report(result: BusyBusinesses) -> Report:
    sizes = [n_items for _, n_items in sorted(result.sizes.collect())]
    fields = {"n_partitions": len(sizes), "n_items": sizes}
    return Report(
        result.as_sections(), _collect_count(result.skipped), fields, result.businesses
    )


def _parse_input(
    spark: SparkSession, path: str, fields: Sequence[Field], keep_splits: bool = False
) -> DataFrame:
    """Read and parse JSON Lines. ``keep_splits`` preserves the input partitioning for reporting."""
    lines = read_lines(spark, path)
    return parse_lines(lines if keep_splits else spread(lines), fields)


def _business_id_if_valid(fields: Sequence[Field], strict: bool) -> Column:
    """Return the business ID, or null for invalid records so they group together and never join."""
    return F.when(is_valid_record(fields, strict), F.col("business_id")).alias(
        "business_id"
    )


def _collect_count(count_df: DataFrame) -> int:
    return sum(count for (count,) in count_df.collect())
