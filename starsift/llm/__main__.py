"""Apply one corpus operator to a data folder and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from starsift.llm import queries
from starsift.session import build_session

QUERIES = (
    queries.toxicity,
    queries.language_id,
    queries.quality_rules,
    queries.line_dedup,
    queries.near_dedup,
    queries.passage_dedup,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.top_k_search,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="operator")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "folder", help="the folder that holds the Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
