"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starsift.functions.stars import ROUNDING_MODES
from starsift.jobs import loads, reports
from starsift.jobs.search import ReviewIndex
from starsift.operators.partitioning import STRATEGIES
from starsift.plans.catalog import QUERIES
from starsift.plans.defaults import TOP
from starsift.session import build_session
from starsift.sources.lines import read_stopwords

Job = Callable[..., object]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand in ``argv``, passing the parsed arguments to its job function."""
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    if job is None:
        print(
            "\n".join(
                f"{name}: {_get_doc_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    job(build_session(), **arguments)


def _run_all_reports(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    stopword_path: str,
    output_folder: str,
    strict: bool,
    **parameters: int | str,
) -> None:
    paths = review_path, business_path, stopword_path, output_folder
    reports.run_all_reports(
        spark, *paths, reports.ReportParameters(**parameters), strict=strict
    )


def _run_validation(
    spark: SparkSession, review_path: str, business_path: str, output: str
) -> None:
    loads.validate_exports(spark, review_path, business_path).write.json(output)


def _build_index(
    spark: SparkSession, table: str, stopword_path: str, folder: str
) -> None:
    stopwords = read_stopwords(spark, stopword_path)
    ReviewIndex(spark, folder).build(spark.read.parquet(table), stopwords)


def _run_search(spark: SparkSession, folder: str, searches: list[str]) -> None:
    results = ReviewIndex(spark, folder).search(searches, TOP)
    results.orderBy("search", "rank").show(TOP * len(searches), truncate=False)


def _run_query(spark: SparkSession, name: str, folder: str, output: str | None) -> None:
    result = QUERIES[name](spark, folder)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, job: Job | None, *paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path in paths:
            subparser.add_argument(path)
        if job and "strict" in inspect.signature(job).parameters:
            help_text = "skip and count bad lines instead of failing"
            subparser.add_argument(
                "--lenient", dest="strict", action="store_false", help=help_text
            )
        return subparser

    export_paths = ("review_path", "business_path")

    summary = "report review totals, distinct users, top users and top words"
    paths = ("review_path", "output_path", "stopword_path")
    profile_parser = add_command("profile", summary, reports.run_review_profile, *paths)
    profile_parser.add_argument("year", type=int)
    profile_parser.add_argument("m", type=int, help="how many users to list")
    profile_parser.add_argument("n", type=int, help="how many words to list")

    summary = "report the best categories by mean stars"
    ranking_parser = add_command(
        "categories",
        summary,
        reports.run_category_ranking,
        *export_paths,
        "output_path",
    )
    ranking_parser.add_argument("n", type=int, help="how many categories to list")
    ranking_parser.add_argument(
        "--rounding", choices=ROUNDING_MODES, default=ROUNDING_MODES[0]
    )
    ranking_parser.add_argument("--include-unreviewed", action="store_true")

    summary = "report busy businesses and the partition layout of the reviews"
    busy_parser = add_command(
        "busy", summary, reports.run_busy_businesses, "review_path", "output_path"
    )
    busy_parser.add_argument("partition_type", choices=STRATEGIES)
    busy_parser.add_argument(
        "num_partitions", type=int, help="ignored by the default partition type"
    )
    busy_parser.add_argument(
        "n", type=int, help="list businesses with more reviews than this"
    )

    summary = "write all three reports into a folder, resuming after a stop"
    reports_parser = add_command(
        "reports",
        summary,
        _run_all_reports,
        *export_paths,
        "stopword_path",
        "output_folder",
    )
    reports_parser.add_argument("year", type=int)
    for option in (
        "top-users",
        "top-words",
        "top-categories",
        "busy-over",
        "num-partitions",
    ):
        reports_parser.add_argument(f"--{option}", type=int, default=argparse.SUPPRESS)
    reports_parser.add_argument(
        "--partition-type", choices=STRATEGIES, default=argparse.SUPPRESS
    )

    for dataset, load_job in (
        ("reviews", loads.load_reviews),
        ("businesses", loads.load_businesses),
    ):
        summary = f"load an export of {dataset} into a Parquet table"
        add_command(
            f"load-{dataset}", summary, load_job, "source", "table", "quarantine"
        )

    summary = (
        "store the reviews by year, each with its business's name, city and categories"
    )
    add_command(
        "publish", summary, loads.publish_joined_reviews, *export_paths, "folder"
    )

    summary = "index the words of a Parquet table of reviews"
    add_command("index", summary, _build_index, "table", "stopword_path", "folder")
    search_parser = add_command(
        "search", "show the reviews that best match each search", _run_search, "folder"
    )
    search_parser.add_argument("searches", nargs="+")

    summary = "list every fault that would stop a strict load, in a new folder"
    add_command("validate", summary, _run_validation, *export_paths, "output")

    query_parser = add_command(
        "query", "run a ready-made query over a data folder", _run_query
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("folder")
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    add_command("list", "describe the ready-made queries", None)
    return parser


def _get_doc_summary(function: Job) -> str:
    return inspect.getdoc(function).splitlines()[0]
