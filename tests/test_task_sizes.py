"""Tests that text-processing jobs scale task count, not task size, with review text volume."""

import uuid

import pytest

from starsift import workspace
from starsift.jobs.search import ReviewIndex
from starsift.models.topics import review_topics
from starsift.operators import words


@pytest.fixture
def assert_tasks_follow_text(spark, configure, monkeypatch):
    """Return a helper that runs a job and asserts that its task count scales with text volume.

    The input is sized to require more tasks than the session has partitions or cores.
    """
    sc = spark.sparkContext
    min_tasks = 3 * max(8, sc.defaultParallelism)
    monkeypatch.setattr(workspace, "TASK_TEXT_BYTES", 400, raising=False)
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"})
    reviews_df = spark.range(0, 40 * min_tasks, 1, 2).selectExpr(
        "md5(string(id)) AS review_id",
        "md5(string(id)) AS business_id",
        "'tasty soup' AS text",
        "id AS received_at",
    )

    def assert_task_count(run_job):
        job_group_id = uuid.uuid4().hex
        original_conf = spark.conf.getAll
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            assert run_job(reviews_df).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = (
            tracker.getStageInfo(stage_id)
            for job_info in job_infos
            for stage_id in job_info.stageIds
        )
        assert max(stage.numTasks for stage in stages if stage) >= min_tasks
        assert spark.conf.getAll == original_conf

    return assert_task_count


def test_keywords(assert_tasks_follow_text, stopwords):
    assert_tasks_follow_text(
        lambda reviews_df: words.business_keywords(reviews_df, stopwords, 5)
    )


def test_topics(assert_tasks_follow_text, stopwords):
    assert_tasks_follow_text(
        lambda reviews_df: review_topics(reviews_df, stopwords, iterations=1)
    )


def test_top_words_per_category(assert_tasks_follow_text, stopwords):
    def get_top_words(reviews_df):
        businesses_df = reviews_df.selectExpr("business_id", "'Soups' AS categories")
        return words.top_words_per_category(reviews_df, businesses_df, stopwords, 5)

    assert_tasks_follow_text(get_top_words)


def test_search_index(assert_tasks_follow_text, spark, stopwords, tmp_path):
    def build_index_and_search(reviews_df):
        index = ReviewIndex(spark, str(tmp_path / "index"))
        index.build(reviews_df, stopwords)
        return index.search(["soup"], 5)

    assert_tasks_follow_text(build_index_and_search)
