"""Test data and builders. All reviews, businesses and malformed lines are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_REVIEWS_SCHEMA = pa.schema(
    {
        "review_id": pa.string(),
        "user_id": pa.string(),
        "business_id": pa.string(),
        "stars": pa.float64(),
        "date": pa.string(),
        "text": pa.string(),
        "received_at": pa.timestamp("us"),
    }
)
_BUSINESSES_SCHEMA = pa.schema(
    dict.fromkeys(("business_id", "name", "city", "categories"), pa.string())
)
_LINES_SCHEMA = pa.schema({"line_id": pa.int64(), "line": pa.string()})

REVIEWS = [
    dict(zip(("user_id", "business_id", "stars", "date", "text"), values, strict=True))
    for values in [
        ("u2", "a1", 5.0, "2017-03-01 10:00:00", "Great pizza, GREAT service!"),
        ("u2", "a1", 4.0, "2017-12-31 23:59:59", "Don't skip the pizza."),
        ("u10", "a1", 4.0, "2018-01-01 00:00:00", "pizza(2nd visit)[great]"),
        ("u10", "a1", 4, "2018-06-15", "The café\nis well-run"),
        ("U3", "b2", 1.0, "2017-07-04 12:00:00", "CAFÉ: slow; service?"),
        ("U3", "c3", 3.0, "2016-02-29 08:00:00", ""),
        ("u4", "d4", 2.0, "2016-05-05 09:00:00", "123 !!!"),
        ("u4", "z9", 5.0, "2019", "the"),
        ("u4", "z9", 5.0, "2019-09-09 09:09:09", "slow"),
    ]
]
# z9 has reviews but no business record; e5 has no reviews.
BUSINESSES = [
    {"business_id": "a1", "categories": "Pizza, Food,Bars"},
    {"business_id": "b2", "categories": " Food , Cafes"},
    {"business_id": "c3", "categories": None},
    {"business_id": "d4", "categories": ""},
    {"business_id": "e5", "categories": "Spas"},
]
STOPWORDS = ["the", "is  ", "don't", "Great", " slow"]


class ExportPaths(NamedTuple):
    reviews: str
    businesses: str
    stopwords: str


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def reviews_frame(spark: SparkSession, reviews: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(reviews_table(reviews))


def links_frame(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return frame(spark, "user_id string, business_id string", edges)


def businesses_frame(spark: SparkSession, businesses: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(businesses), _BUSINESSES_SCHEMA)
    )


def lines_frame(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(_lines_table(lines))


def reviews_table(reviews: Sequence[dict]) -> pa.Table:
    """Build an Arrow table of reviews, with defaults for the non-null `review_id` and `received_at`."""
    records = [
        {"review_id": f"r{i}", "received_at": datetime(2020, 1, 1), **review}
        for i, review in enumerate(reviews)
    ]
    return pa.Table.from_pylist(records, _REVIEWS_SCHEMA)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def write_tables(
    folder: Path,
    reviews=(),
    businesses=(),
    review_lines=(),
    business_lines=(),
    stopword_lines=(),
) -> str:
    """Write each table as three Parquet part files under `folder` and return the folder path."""
    tables = {
        "reviews": reviews_table(reviews),
        "businesses": pa.Table.from_pylist(list(businesses), _BUSINESSES_SCHEMA),
        "review_lines": _lines_table(review_lines),
        "business_lines": _lines_table(business_lines),
        "stopword_lines": _lines_table(stopword_lines),
    }
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        rows_per_file = math.ceil(len(table) / 3)
        for part in range(3):
            path = folder / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)
    return str(folder)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_exports(folder: Path, more_reviews=(), more_businesses=()) -> ExportPaths:
    return ExportPaths(
        write_lines(
            folder / "reviews.json", [*map(json.dumps, REVIEWS), *more_reviews]
        ),
        write_lines(
            folder / "businesses.json", [*map(json.dumps, BUSINESSES), *more_businesses]
        ),
        write_lines(folder / "stopwords.txt", STOPWORDS),
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Build small tables with nulls, duplicates, skew, unusual IDs, invalid dates and non-finite stars."""
    rng = random.Random(seed)
    user_ids = [None, "", " u1", "U1", "é", "～", "𝐀", *(f"u{n}" for n in range(25))]
    business_ids = [
        "",
        " b1",
        "B1",
        'q"\\',
        "😀x😀",
        "～",
        "[1]",
        *(f"b{n}" for n in range(15)),
        "d",
        "n",
    ]
    vocabulary = "the The good BAD don't café ÜBER 好吃 a𝐀b e\u0301te x²y 2nd well-run so ﬁne".split()
    category_names = [
        "Food",
        "food",
        " Bars",
        "Bars\t",
        "\xa0Spas\u3000",
        "",
        " ",
        "Cafés",
        "𝐀rt",
        "4.5",
    ]

    def make_business() -> dict:
        categories = ",".join(rng.choices(category_names, k=rng.randint(1, 5)))
        return {
            "business_id": rng.choice([*business_ids[:-3], "d", "unreviewed"]),
            "name": rng.choice([None, "Corner", 'The "Yard"']),
            "city": rng.choice([None, "Aton", "aton", " Aton", "Bex"]),
            "categories": rng.choice([categories] * 6 + [None, "", ","]),
        }

    def make_review() -> dict:
        event_time = datetime(rng.choice([2014, 2016, 2017, 2018, 2019]), 12, 31, 22)
        event_time -= timedelta(days=rng.choice([0, 0, 1, 89, 90, 91]))
        event_time += timedelta(minutes=15 * rng.randrange(12))
        edge_case_dates = [
            None,
            "",
            "2017",
            "2017-02-30 10:00:00",
            "31/12/2017",
            "２０１７-01-01",
            "0000",
        ]
        edge_case_dates += [
            "2017-12-31T10:00:00Z",
            "2017-12-31 24:00:00",
            "2017-1-1",
            "20171",
            " 2017",
        ]
        text = rng.choice([" ", ", ", "\n", "\xa0", "\u2028"]).join(
            rng.choices(vocabulary, k=rng.randrange(9))
        )
        return {
            "review_id": f"r{rng.randrange(500)}",
            "user_id": rng.choice(user_ids + ["u0"] * 12),
            "business_id": rng.choice([None, *business_ids] + ["b0"] * 12),
            "stars": rng.choice(
                [1, 2, 3, 4, 5] * 4 + [2.5, -1, 0, 10, None, math.nan, math.inf]
            ),
            "date": rng.choice([str(event_time)] * 40 + edge_case_dates),
            "text": rng.choice([text] * 9 + [None]),
            "received_at": event_time + timedelta(days=rng.choice([0, 0, 0, 45])),
        }

    def to_fuzzed_json_line(record: dict) -> str:
        record.pop("received_at", None)
        field = rng.choice(list(record))
        if rng.random() < 0.25:
            record[field] = rng.choice(
                [None, 7, True, "4.5", "4,5", ["x"], {"text": "inner"}]
            )
        elif rng.random() < 0.1:
            del record[field]
        valid_json = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        duplicate_key_json = f'{{"{field}": 1, {valid_json[1:]}'
        malformed_lines = [
            valid_json[:-5],
            valid_json * 2,
            f"[{valid_json}]",
            "",
            " \t",
            "null",
            "17",
            "retrying",
        ]
        return rng.choice(
            [valid_json] * 40
            + [f"  {valid_json} ", duplicate_key_json] * 3
            + malformed_lines
        )

    reviews = [make_review() for _ in range(700)]
    businesses = [make_business() for _ in range(36)]
    return {
        "reviews": reviews
        + reviews[:40]
        + [{**r, "text": "edited"} for r in reviews[30:60]],
        "businesses": businesses + businesses[:3],
        "review_lines": [to_fuzzed_json_line(make_review()) for _ in range(600)],
        "business_lines": [to_fuzzed_json_line(make_business()) for _ in range(50)],
        "stopword_lines": [
            "the",
            "the\t",
            "so\xa0",
            "The",
            " good",
            "don't",
            "",
            "über",
            "a bit",
        ],
    }


def _lines_table(lines: Sequence[str]) -> pa.Table:
    rows = [
        {"line_id": line_id, "line": line}
        for line_id, line in enumerate(lines, start=1)
    ]
    return pa.Table.from_pylist(rows, _LINES_SCHEMA)
