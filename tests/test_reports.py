"""End-to-end tests for the report jobs, from text files to JSON. The bad lines are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starsift import cli
from starsift.jobs import reports
from starsift.sources.documents import read_reports, write_report
from starsift.sources.files import Files
from starsift.sources.lines import read_lines
from tests.comparing import assert_same_rows
from tests.samples import frame, write_exports, write_lines

EXPECTED_PROFILE = {
    "A": 9,
    "B": 3,
    "C": 4,
    "D": [["u4", 3], ["U3", 2], ["u10", 2]],
    "E": ["great", "pizza", "café", "service"],
}
EXPECTED_CATEGORIES = {"result": [["Bars", 4.2], ["Pizza", 4.2], ["Food", 3.6]]}
EXPECTED_BUSY = {
    "n_partitions": 6,
    "n_items": [1, 0, 5, 0, 1, 2],
    "result": [["a1", 4], ["z9", 2]],
}
PARAMETERS = reports.ReportParameters(2017, 3, 4, 3, busy_over=1, num_partitions=6)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out" / "report.json")


def read_json(path):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def run_profile(spark, paths, output, **mode):
    return reports.run_review_profile(
        spark, paths.reviews, output, paths.stopwords, 2017, 3, 4, **mode
    )


def run_categories(spark, paths, output, **mode):
    return reports.run_category_ranking(
        spark, paths.reviews, paths.businesses, output, 3, **mode
    )


def run_busy(spark, paths, output, **mode):
    return reports.run_busy_businesses(
        spark, paths.reviews, output, "first_last", 6, 1, **mode
    )


parametrize_reports = pytest.mark.parametrize(
    ("run", "expected"),
    [
        (run_profile, EXPECTED_PROFILE),
        (run_categories, EXPECTED_CATEGORIES),
        (run_busy, EXPECTED_BUSY),
    ],
    ids=["profile", "categories", "busy"],
)


@parametrize_reports
def test_run_overwrites_existing_report(spark, exports, output, run, expected):
    write_lines(Path(output), ["an earlier report " * 100])
    assert run(spark, exports, output).n_bad_lines == 0
    assert read_json(output) == expected


@parametrize_reports
def test_strict_mode_fails_and_lenient_mode_counts_bad_lines(
    spark, tmp_path, output, run, expected
):
    paths = write_exports(tmp_path, ["", '{"business_id": "a1", "sta', "{}"])
    with pytest.raises(PySparkException, match="bad line"):
        run(spark, paths, output)
    assert not Path(output).parent.exists()
    assert run(spark, paths, output, strict=False).n_bad_lines == 3
    assert read_json(output) == expected


def test_bad_business_line_is_detected_without_matching_reviews(
    spark, tmp_path, output
):
    paths = write_exports(
        tmp_path, more_businesses=['{"business_id": "x", "categories": []}']
    )
    with pytest.raises(PySparkException, match="categories invalid"):
        run_categories(spark, paths, output)
    assert run_categories(spark, paths, output, strict=False).n_bad_lines == 1


def test_unreviewed_categories_and_half_up_rounding(spark, tmp_path, output):
    paths = write_exports(tmp_path, more_businesses=['{"categories": "Of A Bad Line"}'])
    options = {"strict": False, "rounding": "half_up", "include_unreviewed": True}
    reports.run_category_ranking(
        spark, paths.reviews, paths.businesses, output, 9, **options
    )
    means = [
        ["Bars", 4.3],
        ["Pizza", 4.3],
        ["Food", 3.6],
        ["Cafes", 1.0],
        ["Spas", 0.0],
    ]
    assert read_json(output) == {"result": means}


def test_empty_business_id_is_invalid_only_with_custom_partitioning(
    spark, tmp_path, output
):
    paths = write_exports(tmp_path, ['{"business_id": ""}'] * 2)
    assert run_busy(spark, paths, output, strict=False).n_bad_lines == 2
    reports.run_busy_businesses(spark, paths.reviews, output, "default", 6, 1)
    expected = {
        "n_partitions": 1,
        "n_items": [11],
        "result": [["", 2], *EXPECTED_BUSY["result"]],
    }
    assert read_json(output) == expected


def test_reports_handle_empty_export(spark, exports, tmp_path):
    paths = exports._replace(reviews=write_lines(tmp_path / "none.json", []))
    report_paths = reports.run_all_reports(
        spark, *paths, str(tmp_path / "out"), PARAMETERS
    )
    assert [read_json(path) for path in report_paths.values()] == [
        {"A": 0, "B": 0, "C": 0, "D": [], "E": []},
        {"result": []},
        {"n_partitions": 6, "n_items": [0] * 6, "result": []},
    ]


def test_resumed_run_writes_only_missing_reports(spark, exports, tmp_path, monkeypatch):
    def interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Files, "copy_into", interrupt)
        reports.run_all_reports(spark, *exports, str(output_dir), PARAMETERS)
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in output_dir.glob("*.json")
    }
    assert {path.name for path in completed_mtimes} == {
        "profile.json",
        "categories.json",
    }

    report_paths = reports.run_all_reports(spark, *exports, str(output_dir), PARAMETERS)
    assert [read_json(path) for path in report_paths.values()] == [
        EXPECTED_PROFILE,
        EXPECTED_CATEGORIES,
        EXPECTED_BUSY,
    ]
    assert completed_mtimes == {
        path: path.stat().st_mtime_ns for path in completed_mtimes
    }


def test_all_reports_with_default_partitioning(spark, tmp_path):
    paths = *write_exports(tmp_path, ["{}"]), str(tmp_path / "out")
    parameters = replace(PARAMETERS, partition_type="default")
    report_paths = reports.run_all_reports(spark, *paths, parameters, strict=False)
    expected_busy = EXPECTED_BUSY | {"n_partitions": 1, "n_items": [9]}
    assert [read_json(path) for path in report_paths.values()] == [
        EXPECTED_PROFILE,
        EXPECTED_CATEGORIES,
        expected_busy,
    ]


def test_large_report_written_in_parts_round_trips(
    spark, as_if_large, configure, output
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    names = sorted(
        ["", '"', "a\nb", "]", "{", "7", "😀", "～", *map("b{}".format, range(900))]
    )
    pairs = [[name, len(name)] for name in names]
    for _ in range(2):
        write_report(
            spark,
            output,
            {"n": 2},
            frame(spark, "name string, n long", reversed(pairs)),
        )
    assert read_json(output) == {"n": 2, "result": pairs}
    entries = [
        ("result", position, name, float(n))
        for position, (name, n) in enumerate(pairs, start=1)
    ]
    assert_same_rows(
        read_reports(spark, output).drop("report"), [("n", 1, None, 2.0), *entries]
    )


def test_write_report_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        write_report(spark, str(tmp_path), {"A": 1})


def test_cli_report_commands(spark, exports, output, tmp_path):
    cli.main(["profile", exports.reviews, output, exports.stopwords, "2017", "3", "4"])
    assert read_json(output) == EXPECTED_PROFILE
    cli.main(
        ["categories", exports.reviews, exports.businesses, output, "3", "--lenient"]
    )
    assert read_json(output) == EXPECTED_CATEGORIES
    cli.main(["busy", exports.reviews, output, "first_last", "6", "1"])
    assert read_json(output) == EXPECTED_BUSY
    cli.main(
        ["reports", *exports, str(tmp_path / "all"), "2017", "--top-categories", "3"]
    )
    assert read_json(tmp_path / "all" / "categories.json") == EXPECTED_CATEGORIES


def test_cli_load_validate_query_and_list_commands(
    spark, exports, small_folder, tmp_path, capsys
):
    table_path, quarantine_path, errors_path = (
        str(tmp_path / name) for name in ("table", "bad", "faults")
    )
    cli.main(["load-businesses", exports.businesses, table_path, quarantine_path])
    assert spark.read.parquet(table_path).count() == 5
    cli.main(["validate", exports.businesses, exports.businesses, errors_path])
    assert spark.read.json(errors_path).count() == 5 * 4
    cli.main(["query", "count_reviews", small_folder])
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "|n_reviews|" in stdout and "top_words: The most frequent words." in stdout
