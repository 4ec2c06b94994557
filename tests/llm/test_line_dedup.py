import re
import string

import pytest
from pyspark.sql import functions as F

from starsift.llm.line_dedup import dedup_lines
from starsift.scratch import ScratchSpace
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_passed_through,
    docs_frame,
    apply_random_edits,
    cluster_similar_sets,
    random_text,
    with_clashing_columns,
)


def shingles(line):
    line = line.strip(" \t\r")
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))} - {""}


def test_matches_brute_force(spark, rng, as_if_large):
    originals = [
        random_text(rng, 90, alphabet)
        for alphabet in ("abcdefgh", "äöüßéñ好吃", "ab𝐀𝐁😀🙂")
    ]
    originals += [random_text(rng, 90) for _ in range(10)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.choice([0, 1, 1, 40]))
        for _ in range(200)
    ]
    lines += ["Menu", " Menu\r", "menu", "", " "] * 8 + originals
    rng.shuffle(lines)
    roots = cluster_similar_sets([shingles(line) for line in lines], 0.8)
    rows, expected = [], []
    for start in range(0, len(lines), 6):
        indices = range(len(lines))[start : start + 6]
        retained_lines = [lines[index] for index in indices if roots[index] == index]
        rows.append((start, "\n".join(lines[index] for index in indices)))
        expected.append(
            (
                start,
                "\n".join(retained_lines),
                len(indices),
                len(indices) - len(retained_lines),
            )
        )
    assert_same_rows(dedup_lines(docs_frame(spark, rows).repartition(3)), expected)


@pytest.mark.parametrize("settings", [{}, {"miss_rate": 1e-4}])
def test_lines_sharing_a_passage_are_removed_only_if_near_duplicates(
    spark, rng, settings
):
    passage = random_text(rng, 60)
    lines = [f"{random_text(rng, rng.randint(1, 40))} {passage}" for _ in range(300)]
    lines += [apply_random_edits(rng, line, 1) for line in lines[:30]]
    roots = cluster_similar_sets([shingles(line) for line in lines], 0.8)
    result = dedup_lines(docs_frame(spark, enumerate(lines)), **settings)
    expected = [(doc_id, int(root != doc_id)) for doc_id, root in enumerate(roots)]
    assert_same_rows(result.select("doc_id", "n_removed"), expected)


def test_high_recall_and_no_false_positives_near_threshold(spark, rng):
    pairs = []
    for _ in range(600):
        line = random_text(rng, rng.randint(20, 60))
        pairs.append((line, line[: round(len(line) * rng.uniform(0.77, 0.85))]))
    expected_ids = {
        doc_id
        for doc_id, (line, prefix) in enumerate(pairs)
        if len(shingles(prefix)) / len(shingles(line)) >= 0.8
    }
    modified_docs = dedup_lines(
        docs_frame(spark, enumerate(map("\n".join, pairs)))
    ).where("n_removed > 0")
    actual_ids = {row.doc_id for row in modified_docs.collect()}
    assert 200 < len(expected_ids) < 400
    assert actual_ids <= expected_ids and len(actual_ids) >= 0.98 * len(expected_ids)


def test_high_recall_for_short_lines_at_threshold(spark, rng):
    lines = ["".join(rng.choices(string.ascii_letters, k=17)) for _ in range(2000)]
    assert {(len(shingles(line[:15])), len(shingles(line))) for line in lines} == {
        (8, 10)
    }
    docs = docs_frame(spark, enumerate(f"{line}\n{line[:15]}" for line in lines))
    assert dedup_lines(docs).where("n_removed = 1").count() >= 0.98 * len(lines)


def test_repeated_shingles_count_once_per_line(spark, rng):
    passage = random_text(rng, 60)
    lines = [passage * 2, passage * 30, passage * 30 + random_text(rng, 17)]
    assert cluster_similar_sets([shingles(line) for line in lines], 0.8) == [0, 0, 2]
    result = dedup_lines(docs_frame(spark, enumerate(lines)))
    assert_same_rows(result.select("doc_id", "n_removed"), [(0, 0), (1, 1), (2, 0)])


def test_edge_cases(spark, rng):
    long_line = random_text(rng, 40_000)
    rows = [
        (None, "shared\nonly here"),
        (3, None),
        (4, ""),
        (5, "\n \n"),
        (7, "shared\nshared"),
    ]
    rows += [(8, "twice"), (8, "twice"), (8, "other\nshared"), (9, "x\n" * 20_000)]
    rows += [(1, long_line), (2, apply_random_edits(rng, long_line, 50))]
    result = dedup_lines(with_clashing_columns(docs_frame(spark, rows)))
    expected = [
        (None, "only here", 2, 1),
        (3, None, 0, 0),
        (4, "", 1, 0),
        (5, "\n \n", 3, 0),
    ]
    expected += [
        (7, "shared", 2, 1),
        (8, "twice", 1, 0),
        (8, "twice", 1, 0),
        (8, "other", 2, 1),
    ]
    expected += [(9, "x\n", 20_001, 19_999), (1, long_line, 1, 0), (2, "", 1, 1)]
    assert_same_rows(result.select("doc_id", "text", "n_lines", "n_removed"), expected)
    assert_passed_through(result, "n_lines")


def test_empty_input(spark):
    assert dedup_lines(docs_frame(spark, [])).collect() == []


def test_plans_have_no_python_udfs_or_cross_joins(spark, rng, monkeypatch):
    captured_dfs = []
    original_save = ScratchSpace.save
    line = random_text(rng, 80)

    def capture_and_save(scratch, df, **totals):
        captured_dfs.append(df)
        return original_save(scratch, df, **totals)

    monkeypatch.setattr(ScratchSpace, "save", capture_and_save)
    captured_dfs.append(dedup_lines(docs_frame(spark, [(1, line), (2, line + "s")])))
    assert [row.n_removed for row in captured_dfs[-1].orderBy("doc_id").collect()] == [
        0,
        1,
    ]
    for df in captured_dfs:
        plan = df._jdf.queryExecution().analyzed().toString()
        assert not re.search("Python|Pandas|InArrow|UDF|Cross", plan)


def test_tables_near_size_limit_are_broadcast_only_to_avoid_shuffling_text(
    spark, rng, monkeypatch
):
    broadcast_columns = set()
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_columns.update(df.columns) or original_broadcast(df),
    )
    monkeypatch.setattr("starsift.scratch.BROADCAST_BYTES", 8000)
    lines = [random_text(rng, 80) for _ in range(40)]
    texts = [f"{line}\n{line}{'s' * (index % 2)}" for index, line in enumerate(lines)]
    result = dedup_lines(docs_frame(spark, enumerate(texts)))
    assert_same_rows(result.select("doc_id", "text"), list(enumerate(lines)))
    assert {"text_from", "line_nos"} <= broadcast_columns and not {
        "sketch",
        "first",
    } & broadcast_columns
