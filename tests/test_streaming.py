"""Streams fed in several batches, stopped in the middle of one, and restarted."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.jobs.upserts import split_by_arrival_date
from starsift.plans import streams
from starsift.plans.defaults import BATCH_CUTOFFS
from starsift.sources.files import Files
from starsift.sources.tables import Tables
from starsift.streaming.activity import BusyBusinessAlerts, MonthlyRatings, UserSessions
from starsift.streaming.feeds import read_line_stream, read_review_stream
from starsift.streaming.ingest import RedeliveryFilter, ReviewIngest
from starsift.streaming.reports import LiveCategoryRanking, LiveProfile
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import read_rows, reviews_table, write_lines

JOBS = {
    RedeliveryFilter: (lambda tables: (), streams.STREAM_DROP_REDELIVERIES_SQL),
    LiveProfile: (
        lambda tables: (tables.stopwords, 2017, 10, 10),
        streams.STREAM_REVIEW_PROFILE_SQL,
    ),
    LiveCategoryRanking: (
        lambda tables: (tables.businesses,),
        streams.STREAM_CATEGORY_RANKING_SQL,
    ),
    BusyBusinessAlerts: (lambda tables: (10,), streams.STREAM_BUSY_BUSINESS_ALERTS_SQL),
    MonthlyRatings: (lambda tables: (), streams.STREAM_MONTHLY_RATINGS_SQL),
    UserSessions: (lambda tables: (), streams.STREAM_USER_SESSIONS_SQL),
}


class Inbox:
    """A folder into which files arrive one after another."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder, self.n_files = folder, 0

    def deliver(self, rows):
        self.n_files += 1
        path = self.folder / str(self.n_files)
        if isinstance(rows[0], str):
            write_lines(path, rows)
        else:
            pq.write_table(reviews_table(rows), path)
        os.utime(path, (self.n_files, self.n_files))


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


def run_with_interruptions(monkeypatch, inbox, rows, catch_up):
    """Three batches: the second stops just before a commit, the third just after one."""
    commit, size = Files.write_text, len(rows) // 3

    def stop(*arguments):
        raise RuntimeError("stopped")

    def commit_and_stop(*arguments):
        commit(*arguments)
        stop()

    inbox.deliver(rows[:size])
    catch_up()
    for batch, failure in (
        (rows[size : 2 * size], stop),
        (rows[2 * size :], commit_and_stop),
    ):
        inbox.deliver(batch)
        with monkeypatch.context() as patch:
            patch.setattr(Files, "write_text", failure)
            with pytest.raises(StreamingQueryException, match="stopped"):
                catch_up()
        catch_up()
    return catch_up()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restarts_neither_lose_nor_double_reviews(
    spark, odd_folder, inbox, monkeypatch, job
):
    arguments, statement = JOBS[job]

    def catch_up():
        fresh = job(
            spark,
            str(inbox.folder.parent / "job"),
            *arguments(Tables(spark, odd_folder)),
        )
        return fresh.catch_up(read_review_stream(spark, str(inbox.folder)))

    rows = sorted(read_rows(odd_folder, "reviews"), key=lambda row: row["received_at"])
    assert_matches_sql(
        run_with_interruptions(monkeypatch, inbox, rows, catch_up),
        odd_folder,
        statement,
    )


def test_restarts_neither_lose_nor_double_lines(
    spark, odd_folder, inbox, monkeypatch, tmp_path
):
    job = ReviewIngest(spark, str(tmp_path / "job"))
    lines = [row["line"] for row in read_rows(odd_folder, "review_lines")]
    feed = read_line_stream(spark, str(inbox.folder))
    result = run_with_interruptions(
        monkeypatch, inbox, lines, lambda: job.catch_up(feed)
    )
    assert_matches_sql(result, odd_folder, streams.STREAM_REVIEW_INGEST_SQL)
    assert {row.line for row in job.quarantine.read().collect()} <= set(lines)


def test_an_alert_comes_with_the_batch_that_passes_the_threshold(
    spark, inbox, tmp_path
):
    def arrive(*days):
        inbox.deliver(
            [{"business_id": "", "received_at": datetime(2020, 1, day)} for day in days]
        )
        query.processAllAvailable()
        return job.result().collect()

    job = BusyBusinessAlerts(spark, str(tmp_path / "job"), 2)
    query = job.start(read_review_stream(spark, str(inbox.folder)), "100 milliseconds")
    alert = [("", datetime(2020, 1, 1), datetime(2020, 1, 3))]
    try:
        assert [arrive(2, 1), arrive(4, 3, 3), arrive(5, 6, 7)] == [[], alert, alert]
    finally:
        query.stop()


def test_alerts_keep_few_arrivals_and_need_no_python_per_business(
    spark, inbox, tmp_path, capsys
):
    job = BusyBusinessAlerts(spark, str(tmp_path / "job"), 2)
    for month in (1, 2, 3):
        times = [datetime(2020, month, day) for day in (4, 3, 2, 1)]
        inbox.deliver([{"business_id": "a", "received_at": time} for time in times])
    query = job.start(read_review_stream(spark, str(inbox.folder), batch_bytes=1))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "InPandas" not in plan and "partial_" in plan.rpartition("Exchange")[2]
    states = (
        spark.read.format("statestore").load(
            f"{job.folder}/progress", operatorId=1, batchId=batch
        )
        for batch in (0, 2)
    )
    first, last = (len(state.first()["value"][0]) for state in states)
    assert first == last


@pytest.mark.parametrize("n", [0, 2])
def test_alerts_with_nulls_repeats_extreme_times_and_late_reviews(
    spark, inbox, tmp_path, n
):
    def arrive(*arrivals):
        rows = [
            {"business_id": business, "received_at": time}
            for business, time in arrivals
        ]
        inbox.deliver([{"review_id": "r", **row} for row in rows])

    one, two, three, four = (datetime(2020, 1, day) for day in (1, 2, 3, 4))
    arrive(*[(None, one), ("untimed", None)] * 3)
    arrive(*[("", two)] * 3, ("far", datetime.min), ("late", three), ("late", four))
    arrive(("", one), *[("far", datetime.max)] * 2, ("late", one), ("late", two))
    expected = {
        0: [
            ("", two, two),
            ("far", datetime.min, datetime.min),
            ("late", three, three),
        ],
        2: [("", two, two), ("far", datetime.min, datetime.max), ("late", one, three)],
    }
    job = BusyBusinessAlerts(spark, str(tmp_path / "job"), n)
    alerts = job.catch_up(read_review_stream(spark, str(inbox.folder), batch_bytes=1))
    assert (
        sorted(tuple(row.values()) for row in alerts.toArrow().to_pylist())
        == expected[n]
    )


def test_a_backlog_is_replayed_in_batches_and_resumes(spark, odd_folder, tmp_path):
    parts = list(
        split_by_arrival_date(Tables(spark, odd_folder).reviews, BATCH_CUTOFFS).values()
    )
    job = BusyBusinessAlerts(spark, str(tmp_path), 10)
    job.replay(parts[:2])
    assert_matches_sql(
        job.replay(parts), odd_folder, streams.STREAM_BUSY_BUSINESS_ALERTS_SQL
    )
    assert job.alerts.batch_ids() == [0, 1, 2]


def test_a_late_review_joins_two_sessions(spark, inbox, tmp_path):
    def review(time, business):
        return {"user_id": "u", "business_id": business, "date": f"2017-01-01 {time}"}

    job = UserSessions(spark, str(tmp_path / "job"))
    feed = read_review_stream(spark, str(inbox.folder), batch_bytes=1)
    inbox.deliver([review("10:00:00", "a"), review("11:00:00", "a")])
    inbox.deliver([review("11:30:01", "b")])
    assert job.catch_up(feed).count() == 3
    inbox.deliver([review("10:30:00", None)])
    joined = ("u", "2017-01-01 10:00:00", "2017-01-01 11:00:00", 3, 1)
    apart = ("u", "2017-01-01 11:30:01", "2017-01-01 11:30:01", 1, 1)
    assert_same_rows(job.catch_up(feed), [joined, apart])
    assert job.spans.batch_ids() == [0, 1, 2]


def test_a_file_with_an_old_time_stamp_still_counts(spark, inbox, tmp_path):
    job = RedeliveryFilter(spark, str(tmp_path / "job"))
    feed = read_review_stream(spark, str(inbox.folder))
    pq.write_table(reviews_table([{"text": "written today"}]), inbox.folder / "fresh")
    job.catch_up(feed)
    inbox.deliver([{"text": "restored from an archive"}])
    assert job.catch_up(feed).count() == 2


def test_versions_differ_by_any_value_but_not_by_arrival(spark, inbox, tmp_path):
    versions = [
        {"text": None},
        {"text": ""},
        {"date": ""},
        {"stars": 0.0},
        {"stars": float("nan")},
    ]
    rows = [{"review_id": "r", **version} for version in versions]
    inbox.deliver(rows * 3)
    inbox.deliver([{**row, "received_at": datetime(2030, 1, 1)} for row in rows])
    inbox.deliver([{"review_id": "r", "stars": -0.0}])
    feed = read_review_stream(spark, str(inbox.folder), batch_bytes=1)
    assert RedeliveryFilter(spark, str(tmp_path / "job")).catch_up(feed).count() == len(
        versions
    )
