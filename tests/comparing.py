"""Test helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("reviews", "businesses", "review_lines", "business_lines", "stopword_lines")

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def open_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    with open_tables(folder) as connection:
        relation = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types, strict=True))
        assert_same_rows(df, relation.fetchall())


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, excluding the plans of cached inputs."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    plan_lines, max_depth = [], math.inf
    for line in explain_output.getvalue().splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if depth <= max_depth:
            plan_lines.append(line)
            max_depth = depth if node.startswith("InMemoryRelation") else math.inf
    return "\n".join(plan_lines).split("== Initial Plan ==")[0]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
