"""Synthetic inputs and brute-force reference implementations for the corpus tests."""

import itertools
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import frame

# Names that the operators use for their own intermediate columns.
CLASHING_COLUMNS = (
    "id print _found _found_ node root count line row start end size weight draw first bucket "
    "content payload digest length score n_lines token_ids kept lang_pred kept_bytes"
).split()


def docs_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys([*CLASHING_COLUMNS, "odd.name"], F.lit("mine")))


def assert_passed_through(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that each clashing column appears once and only `replaced_columns` were overwritten."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows
    for row, name in itertools.product(rows, [*CLASHING_COLUMNS, "odd.name"]):
        assert (row[name] == "mine") == (name not in replaced_columns), name


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def component_roots(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    parents = list(range(n_nodes))

    def find(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return [find(node) for node in range(n_nodes)]


def cluster_similar_sets(sets: Sequence[set], threshold: float) -> list[int]:
    """Cluster by all-pairs Jaccard similarity and return the lowest index in each set's component."""
    edges = (
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if a
        and b
        and (overlap := len(a & b)) / (len(a) + len(b) - overlap) >= threshold
    )
    return component_roots(len(sets), edges)
