"""Tests for loads, extracts and upserts. The invalid lines are synthetic."""

import json
import math
import re
from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift import workspace
from starsift.jobs import extracts, upserts
from starsift.jobs.search import ReviewIndex
from starsift.operators.reviews import sample_reviews, star_totals, with_avg_stars
from starsift.operators.versions import latest_reviews
from starsift.plans.defaults import BATCH_CUTOFFS
from starsift.scratch import ScratchSpace
from starsift.sources import batch_table
from starsift.sources.batch_table import BatchTable
from starsift.sources.exports import read_reviews
from starsift.sources.files import Files
from starsift.sources.lines import read_lines
from starsift.sources.tables import REVIEWS_SCHEMA, Tables
from tests.comparing import assert_same_rows, executed_plan
from tests.samples import (
    REVIEWS,
    frame,
    lines_frame,
    reviews_frame,
    write_exports,
    write_lines,
)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a helper that runs an action and interrupts it between its data write and commit."""

    def interrupt(*args):
        raise KeyboardInterrupt

    def run(action):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Files, "write_text", interrupt)
            action()

    return run


def test_exported_year_is_valid_report_input(spark, reviews, tmp_path):
    row = {
        "user_id": None,
        "business_id": "",
        "stars": 4.5,
        "date": "2017",
        "text": 'a\r\n"b"𝐀',
    }
    extracts.export_year(reviews, str(tmp_path), 2017)
    exported = extracts.export_year(reviews_frame(spark, [row]), str(tmp_path), 2017)
    assert exported.collect() == [tuple(row.values())]
    lines = [
        line
        for part in tmp_path.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert list(map(json.loads, lines)) == [row]
    assert read_reviews(spark, str(tmp_path)).count() == 1


def test_export_does_not_overwrite_unrelated_files(reviews, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError, match="notes.txt"):
            extracts.export_year(reviews, str(path), 2017)
    assert notes.read_text() == "keep"


def test_sampling_depends_only_on_id_and_seed(spark, small_folder):
    def get_sampled_ids(df, seed):
        return {row.review_id for row in sample_reviews(df, 0.3, seed).collect()}

    reviews = Tables(spark, small_folder).reviews
    subset = reviews.filter(F.col("review_id") < "a").repartition(5)
    assert get_sampled_ids(subset, 1) == {
        review_id for review_id in get_sampled_ids(reviews, 1) if review_id < "a"
    }
    assert get_sampled_ids(reviews, 1) != get_sampled_ids(reviews, 2)


def test_partitioned_store(spark, configure, reviews, odd_folder, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store = extracts.PartitionedReviews(spark, str(tmp_path), 6)
    edge_case_reviews = Tables(spark, odd_folder).reviews
    store.write(edge_case_reviews)
    assert (tmp_path / "partition_id=-1").exists()
    assert_same_rows(store.read().drop("partition_id"), edge_case_reviews.collect())

    store.write(reviews)
    assert sorted(path.name[-1] for path in tmp_path.glob("partition_id=*")) == list(
        "0245"
    )
    business_reviews = store.read_business("z9")
    assert business_reviews.count() == 2
    assert "= 5)]" in executed_plan(business_reviews).split("PartitionFilters")[1]


def assert_totals_match(totals, reviews):
    assert_same_rows(
        totals.read().drop("last_batch"), with_avg_stars(star_totals(reviews)).collect()
    )


def test_totals_merge_each_batch_exactly_once_across_restarts(
    spark, odd_folder, tmp_path, stop_before_commit
):
    reviews = Tables(spark, odd_folder).reviews
    batches = upserts.split_by_arrival_date(reviews, BATCH_CUTOFFS)
    totals = upserts.BusinessTotals(spark, str(tmp_path))
    totals.merge(1, batches[1])
    stop_before_commit(lambda: totals.merge(3, batches[3]))
    assert_totals_match(totals, batches[1])

    restarted = upserts.BusinessTotals(spark, str(tmp_path))
    assert [restarted.merge(n, batches[n]) for n in (1, 3, 2, 3)] == [
        False,
        True,
        True,
        False,
    ]
    assert_totals_match(restarted, reviews)


@pytest.mark.parametrize("partitions", [(4, 4, 4, 4), (4, 4, 7, 7), (7, 4, 7, 3)])
def test_latest_reviews_with_edge_case_rows_and_changing_partition_counts(
    spark, tmp_path, configure, partitions
):
    def make_review(review_id, year, text):
        return {
            "review_id": review_id,
            "received_at": datetime(year, 1, 1),
            "text": text,
        }

    first_batch = [
        make_review(None, 2017, "old"),
        make_review("", 2019, "new"),
        make_review("a", 2017, "old"),
    ] * 2
    third_batch = [
        make_review(None, 2018, "new"),
        make_review("", 2018, "old"),
        make_review("a", 2018, None),
    ]
    fourth_batch = [make_review("a", 2018, ""), make_review("A", 2017, None)]
    steps = [
        (first_batch, [(None, "old"), ("", "new"), ("a", "old")]),
        ([], [(None, "old"), ("", "new"), ("a", "old")]),
        (third_batch, [(None, "new"), ("", "new"), ("a", None)]),
        (fourth_batch, [(None, "new"), ("", "new"), ("a", ""), ("A", None)]),
    ]
    for batch_id, (batch, expected) in enumerate(steps):
        configure({"spark.sql.shuffle.partitions": str(partitions[batch_id])})
        latest = upserts.LatestReviews(
            spark, str(tmp_path / "it's 100% café"), max_parts=3
        )
        latest.upsert(batch_id, reviews_frame(spark, batch))
        stored = latest.read().select("review_id", "text")
        assert_same_rows(stored, expected)
        assert_same_rows(stored.filter("review_id = 'a'"), expected[2:3])


def test_unbucketed_reviews_are_bucketed_on_next_compaction(spark, reviews, tmp_path):
    unbucketed = BatchTable(
        spark, str(tmp_path), REVIEWS_SCHEMA, latest_reviews, max_parts=2
    )
    unbucketed.apply(0, reviews)
    latest = upserts.LatestReviews(spark, str(tmp_path), max_parts=2)
    shuffle_counts = []
    for batch_id in (1, 2, 3):
        latest.upsert(batch_id, reviews)
        assert_same_rows(latest.read(), reviews.collect())
        shuffle_counts.append(executed_plan(latest.read()).count("Exchange"))
    assert shuffle_counts == [1, 0, 0]
    assert_same_rows(unbucketed.read(), reviews.collect())


def test_bucket_count_does_not_limit_read_parallelism(
    spark, reviews, tmp_path, configure
):
    latest = upserts.LatestReviews(spark, str(tmp_path))
    for batch_id in (1, 2):
        latest.upsert(batch_id, reviews)
    configure({"spark.sql.shuffle.partitions": "50"})
    assert re.search(
        r"hashpartitioning\(review_id#\d+, 50\)", executed_plan(latest.read())
    )


def test_business_directory_merge(spark, businesses, tmp_path, stop_before_commit):
    export = lines_frame(
        spark,
        [
            '{"business_id": "a1", "categories": "Superseded"}',
            '{"business_id": "a1", "name": "Corner"}',
            '{"business_id": "b2", "categories": ["Bad"]}',
            '{"business_id": "c3", "city": 7}',
            '{"business_id": "f6", "categories": "New"}',
        ],
    )
    directory = upserts.BusinessDirectory(spark, str(tmp_path), businesses)
    outcomes = {
        row.business_id: row.outcome for row in directory.merge(1, export).collect()
    }
    kept_outcomes = dict.fromkeys(["b2", "d4", "e5"], "kept")
    assert outcomes == {
        "a1": "updated",
        "c3": "unchanged",
        "f6": "inserted",
        **kept_outcomes,
    }
    assert directory.quarantine.read().select("line_id").collect() == [(3,)]
    stored = directory.read().collect()
    assert ("a1", "Corner", None, None) in stored

    stop_before_commit(
        lambda: directory.merge(2, lines_frame(spark, ['{"business_id": "x"}']))
    )
    assert_same_rows(directory.read(), stored)
    for batch_id in (1, 2):
        directory.merge(batch_id, export)
        assert_same_rows(directory.read(), stored)


def test_merge_keeps_record_from_last_export_file(spark, tmp_path):
    for part, name in enumerate(["Old", "Newer one"]):
        business_line = json.dumps({"business_id": "a", "name": name})
        write_lines(tmp_path / f"in/part-{part}.json", [business_line])
    directory = upserts.BusinessDirectory(spark, str(tmp_path / "directory"))
    merged = directory.merge(1, read_lines(spark, str(tmp_path / "in")))
    assert merged.first()["name"] == "Newer one"


def test_persisted_index_supports_ad_hoc_queries(spark, stopwords, tmp_path):
    texts = [
        ("a", "Soup, soup and the bread"),
        ("b", "soup"),
        ("c", "soup"),
        ("d", None),
    ]
    rows = [{"review_id": review_id, "text": text} for review_id, text in texts * 2]
    rows.append(
        {"review_id": "b", "text": "withdrawn", "received_at": datetime(2019, 1, 1)}
    )
    ReviewIndex(spark, str(tmp_path)).build(reviews_frame(spark, rows), stopwords)
    actual = ReviewIndex(spark, str(tmp_path)).search(
        ["SOUP soup!", "withdrawn", "the", ""], 2
    )
    # BM25 score: the term appears in three of four reviews, and the mean length is 1.5 words.
    score = math.log(1 + 1.5 / 3.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 1.5))
    assert_same_rows(
        actual, [("SOUP soup!", 1, "b", score, 3), ("SOUP soup!", 2, "c", score, 3)]
    )


def test_scratch_tables_record_metrics_and_are_cleaned_up(spark, tmp_path):
    values = [(1, "é", ["ab"]), (2, None, None)]
    df = frame(spark, "n long, text string, list array<string>", values)
    with ScratchSpace(spark, "trial") as scratch:
        temporary = scratch.save(df, total=F.sum("n"))
        retained = scratch.keep(scratch.save(df))
        scratch.drop(replace(temporary, folder=str(tmp_path)))
    assert (temporary.n_rows, temporary.n_bytes, temporary.totals) == (
        2,
        52,
        {"total": 3},
    )
    assert not Files(spark).exists(temporary.folder)
    assert retained.rows.count() == 2 and tmp_path.exists()


def test_scratch_table_supports_special_characters_in_column_names(spark):
    df = frame(spark, "a long, b string", [(1, "x")]).toDF("odd.name", "back`tick")
    with ScratchSpace(spark, "trial") as scratch:
        saved = scratch.save(df)
        assert (saved.rows.columns, saved.rows.collect()) == (df.columns, [(1, "x")])


def test_batch_table_lists_unused_parts(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "n int", lambda df: df.distinct(), max_parts=2
    )
    assert table.read().collect() == []
    for batch_id, n_unused in enumerate([0, 0, 2, 2]):
        table.apply(batch_id, frame(spark, "n int", [(batch_id,), (0,)]))
        assert len(table.unused_parts()) == n_unused
    assert sorted(table.read().collect()) == [(0,), (1,), (2,), (3,)]


def test_commits_store_appended_batches_as_ranges(spark, tmp_path, stop_before_commit):
    table = BatchTable(spark, str(tmp_path), "n int")
    batch_ids = [7, -1, 0, 1, 2, 3, 4, 5, 9]
    for batch_id in batch_ids:
        if batch_id == 3:
            stop_before_commit(lambda: table.apply(3, frame(spark, "n int", [(99,)])))
        table.apply(batch_id, frame(spark, "n int", [(batch_id,)]))
    assert (
        table.batch_ids()
        == sorted(n for (n,) in table.read().collect())
        == sorted(batch_ids)
    )
    last_commit = json.loads((tmp_path / "commits" / "9.json").read_text())
    assert last_commit == {
        "batches": [[-1, 5], [7, 7], [9, 9]],
        "parts": [[1, 5], [7, 10]],
    }


def test_appended_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "FOLDED_PARTS", 3)
    table = BatchTable(spark, str(tmp_path), "n int")
    n_parts = []
    for batch_id in range(10):
        table.apply(
            batch_id, spark.range(0, 2, 1, 1).select(F.lit(batch_id).alias("n"))
        )
        n_parts.append(batch_id + 1 - len(table.unused_parts()))
    assert n_parts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(table.read(), [(n,) for n in range(10)] * 2)


def test_new_folder_is_under_configured_shared_root(spark):
    root = spark.conf.get(
        workspace.CHECKPOINT_SETTING, None
    ) or workspace.get_shared_root(spark)
    assert root in workspace.new_folder(spark, "trial")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
