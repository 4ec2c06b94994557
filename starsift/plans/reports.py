"""The three reports, as end-to-end jobs on raw exports and as queries on typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import reports as jobs
from starsift.operators import busy, categories, profile, reviews
from starsift.operators.partitioning import DEFAULT_STRATEGY
from starsift.plans import sql_terms as sql
from starsift.plans.defaults import BUSY_THRESHOLD, NUM_PARTITIONS, REPORT_YEAR, TOP
from starsift.sources import documents
from starsift.sources.tables import Tables
from starsift.workspace import new_folder


def _profile_sql(source: str) -> str:
    return f"""
        WITH counted AS (FROM {source}), tallies(section, item, amount) AS (
            SELECT 'A', NULL::VARCHAR, count(*) FROM counted
            UNION ALL SELECT 'B', NULL, count(*) FROM counted WHERE {sql.YEAR} = {REPORT_YEAR}
            UNION ALL SELECT 'C', NULL, count(*) FROM (SELECT DISTINCT user_id FROM counted)
            UNION ALL SELECT 'D', user_id, count(*) FROM counted GROUP BY user_id
            UNION ALL SELECT 'E', word, count(*) FROM {sql.occurrences("counted")} GROUP BY word)
        SELECT section,
               row_number() OVER (PARTITION BY section ORDER BY amount DESC, item NULLS FIRST)
                   ::INTEGER AS rank,
               item, amount
        FROM tallies QUALIFY rank <= {TOP}"""


def _category_ranking_sql(review_source: str, business_source: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY sum(stars) / count(*) DESC, category)::INTEGER AS rank,
               category, {sql.round_to_one_decimal("sum(stars) / count(*)")} AS avg_stars,
               sum(stars) AS stars_sum, count(*) AS n_reviews
        FROM {review_source} JOIN {sql.pieces(business_source)} USING (business_id)
        WHERE stars IS NOT NULL GROUP BY category QUALIFY rank <= {TOP}"""


def _busy_report_sql(source: str, hash_expr: str) -> str:
    return f"""
        WITH placed AS (
            SELECT business_id, {hash_expr} % {NUM_PARTITIONS} AS id
            FROM {source} WHERE business_id <> '')
        SELECT 'n_items' AS section, id::VARCHAR AS item, count(business_id) AS amount
        FROM range({NUM_PARTITIONS}) ids(id) LEFT JOIN placed USING (id) GROUP BY id
        UNION ALL
        SELECT 'result', business_id, count(*) FROM placed
        GROUP BY business_id HAVING count(*) > {BUSY_THRESHOLD}"""


def review_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profile of the raw review export: totals, distinct users, top users and words."""
    tables = Tables(spark, folder)
    paths = (
        tables.path("review_lines"),
        _new_report_path(spark),
        tables.path("stopword_lines"),
    )
    return jobs.run_review_profile(
        spark, *paths, REPORT_YEAR, TOP, TOP, strict=False
    ).rows


REVIEW_PROFILE_REPORT_SQL = _profile_sql(
    f"{sql.REVIEW_RECORDS} WHERE {sql.HAS_PROFILE_FIELDS}"
)


def category_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top categories in the raw exports by review-weighted average rating."""
    tables = Tables(spark, folder)
    paths = (
        tables.path("review_lines"),
        tables.path("business_lines"),
        _new_report_path(spark),
    )
    return jobs.run_category_ranking(spark, *paths, TOP, strict=False).rows


CATEGORY_RANKING_REPORT_SQL = _category_ranking_sql(
    sql.REVIEW_RECORDS, sql.GOOD_BUSINESSES
)


def busy_business_report_default(spark: SparkSession, folder: str) -> DataFrame:
    """Write the busy business report from the raw export without repartitioning reviews.

    Input partitions depend on the cluster, so the returned DataFrame sums their sizes into a
    single row with item ``all``.
    """
    report_df = _run_busy_report(spark, folder, DEFAULT_STRATEGY)
    is_size_row = F.col("section") == "n_items"
    total_df = report_df.filter(is_size_row).agg(
        F.lit("n_items"), F.lit("all"), F.zeroifnull(F.sum("amount"))
    )
    return report_df.filter(~is_size_row).union(total_df)


BUSY_BUSINESS_REPORT_DEFAULT_SQL = f"""
    WITH good AS (SELECT business_id FROM {sql.REVIEW_RECORDS} WHERE business_id IS NOT NULL)
    SELECT 'n_items' AS section, 'all' AS item, count(*) AS amount FROM good
    UNION ALL
    SELECT 'result', business_id, count(*) FROM good
    GROUP BY business_id HAVING count(*) > {BUSY_THRESHOLD}"""


def busy_business_report_first_char(spark: SparkSession, folder: str) -> DataFrame:
    """Write the busy business report from the raw export using ``first_char`` partitioning."""
    return _run_busy_report(spark, folder, "first_char")


BUSY_BUSINESS_REPORT_FIRST_CHAR_SQL = _busy_report_sql(
    sql.REVIEW_RECORDS, sql.FIRST_CHAR
)


def busy_business_report_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """Write the busy business report from the raw export using ``first_last`` partitioning."""
    return _run_busy_report(spark, folder, "first_last")


BUSY_BUSINESS_REPORT_FIRST_LAST_SQL = _busy_report_sql(
    sql.REVIEW_RECORDS, sql.FIRST_LAST
)


def all_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all three reports in one resumable run and read the documents back."""
    tables = Tables(spark, folder)
    input_paths = map(tables.path, ("review_lines", "business_lines", "stopword_lines"))
    parameters = jobs.ReportParameters(REPORT_YEAR)
    output_dir = new_folder(spark, "reports")
    report_paths = jobs.run_all_reports(
        spark, *input_paths, output_dir, parameters, strict=False
    )
    return documents.read_reports(spark, *report_paths.values())


ALL_REPORTS_RUN_SQL = f"""
    SELECT 'profile' AS report, section AS field, rank AS entry_no, item,
           CASE WHEN section <> 'E' THEN amount::DOUBLE END AS amount
    FROM ({REVIEW_PROFILE_REPORT_SQL})
    UNION ALL
    SELECT 'categories', 'result', rank, category, avg_stars FROM ({CATEGORY_RANKING_REPORT_SQL})
    UNION ALL
    SELECT 'busy', 'n_partitions', 1, NULL, {NUM_PARTITIONS}
    UNION ALL
    SELECT 'busy', section,
           CASE section WHEN 'n_items' THEN item::INTEGER + 1
                ELSE row_number() OVER (PARTITION BY section ORDER BY item)::INTEGER END,
           CASE section WHEN 'result' THEN item END, amount
    FROM ({BUSY_BUSINESS_REPORT_FIRST_LAST_SQL})"""


def review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the typed reviews table."""
    tables = Tables(spark, folder)
    return profile.review_profile(
        tables.review_texts, tables.stopwords, REPORT_YEAR, TOP, TOP
    )


REVIEW_PROFILE_SQL = _profile_sql("reviews")


def category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top categories in the typed tables, with averages rounded to one decimal."""
    tables = Tables(spark, folder)
    return categories.category_report(tables.reviews, tables.businesses, TOP)


CATEGORY_REPORT_SQL = _category_ranking_sql(sql.RATED_REVIEWS, "businesses")


def busy_business_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return busy businesses and ``first_last`` partition sizes for the typed reviews table."""
    valid_reviews = Tables(spark, folder).reviews.filter(F.col("business_id") != "")
    return busy.busy_business_report(
        valid_reviews, BUSY_THRESHOLD, "first_last", NUM_PARTITIONS
    ).as_sections()


BUSY_BUSINESS_REPORT_SQL = _busy_report_sql("reviews", sql.FIRST_LAST)


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-business review counts in parallel, along with a summary, and read both back."""
    summary, entries = documents.write_large_report(
        new_folder(spark, "report"),
        reviews.reviews_per_business(Tables(spark, folder).reviews),
        n_businesses=F.count("*"),
        n_reviews=F.coalesce(F.sum("n_reviews"), F.lit(0)),
    )
    totals = documents.read_reports(spark, summary).select("field", "item", "amount")
    return totals.union(entries.select(F.lit(documents.RESULT_FIELD), "*"))


WRITE_REPORT_SQL = """
    SELECT 'result' AS field, business_id AS item, count(*)::DOUBLE AS amount
    FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
    UNION ALL SELECT 'n_businesses', NULL, count(DISTINCT business_id) FROM reviews
    UNION ALL SELECT 'n_reviews', NULL, count(business_id) FROM reviews"""


def _run_busy_report(
    spark: SparkSession, folder: str, partition_type: str
) -> DataFrame:
    paths = Tables(spark, folder).path("review_lines"), _new_report_path(spark)
    partition_args = partition_type, NUM_PARTITIONS
    return jobs.run_busy_businesses(
        spark, *paths, *partition_args, BUSY_THRESHOLD, strict=False
    ).rows


def _new_report_path(spark: SparkSession) -> str:
    return f"{new_folder(spark, 'report')}/report.json"
