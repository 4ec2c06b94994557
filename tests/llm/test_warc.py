"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException

from starsift.llm import warc
from tests.comparing import assert_same_rows
from tests.llm.corpus import random_text, with_clashing_columns
from tests.samples import frame

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_type, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: one\r\n two\r\nContent-Length: {len(block)}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def round_trip(spark, folder, pages_df, **options):
    warc.write_archives(pages_df, str(folder / "whole"), **options)
    warc.normalise_archives(spark, str(folder / "whole"), str(folder / "split up"))
    return warc.read_pages(spark, str(folder / "split up"))


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(
    spark, rng, tmp_path, as_if_large
):
    embedded_record = make_warc_record("response", b"inner").decode()
    long_page = random_text(rng, 500_000, "aé😀\r\n\0")
    rows = [
        (5, "http://a.example/é", "same", 2),
        (2, "http://a.example/\r\nWARC-Type: revisit", "same", None),
        (2, None, "same", None),
        (None, "", "same", 2),
        (None, "u", "no id", None),
        (6, "u", None, None),
        (7, "u", "", 6),
        (-8, "u", embedded_record, None),
        (9, "u", long_page, None),
    ]
    pages_df = with_clashing_columns(
        frame(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    ).repartition(2)
    expected = []
    for page_id, _, html, refers_to in rows:
        payload = (html or "").encode()
        stored_payload, record_type = (
            (None, "revisit") if refers_to else (payload, "response")
        )
        expected.append(
            (
                page_id,
                stored_payload,
                len(payload),
                digest(payload),
                record_type,
                refers_to,
            )
        )
    result_df = round_trip(spark, tmp_path, pages_df)
    assert_same_rows(result_df.drop("url"), expected)
    assert result_df.filter("page_id = 5").first().url == "http://a.example/é"


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "éa"), (4, "u", "éa")],
    )
    result_df = round_trip(spark, tmp_path, pages_df, min_revisit_bytes=3)
    assert_same_rows(
        result_df["page_id", "refers_to"], [(1, None), (2, None), (3, None), (4, 3)]
    )


def test_empty_table_round_trips(spark, tmp_path):
    assert round_trip(spark, tmp_path, frame(spark, PAGES_SCHEMA, [])).collect() == []


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, rng, tmp_path):
    blocks = {
        "warcinfo": b"",
        "resource": rng.randbytes(3_000_000),
        "metadata": b"\r\n\r\nWARC/",
    }
    records = [
        make_warc_record(record_type, block) for record_type, block in blocks.items()
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        (report,) = warc.normalise_archives(
            spark, str(tmp_path / "*.gz"), output_dir
        ).collect()
    assert (report.n_records, report.error) == (3, None)
    archive = (tmp_path / "out" / report.file).read_bytes()
    index = warc.read_index(spark, output_dir).orderBy("offset").collect()
    assert gzip.decompress(archive) == b"".join(records)
    assert [
        gzip.decompress(archive[row.offset :][: row.length]) for row in index
    ] == records
    (actual,) = warc.read_records(
        spark, output_dir, "record_type = 'metadata'"
    ).collect()
    assert (actual.payload, actual.headers["note"]) == (blocks["metadata"], "one two")


def test_corrupt_archives_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    valid_record = make_warc_record("resource", b"fine")
    corrupt_archives = {
        "cut": gzip.compress(
            valid_record + make_warc_record("resource", b"x" * 99)[:-50]
        ),
        "stray": gzip.compress(valid_record + b"not a record\r\n"),
        "unsized": gzip.compress(
            valid_record + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"
        ),
        "unfinished": gzip.compress(valid_record)[:-4],
    }
    for name, content in corrupt_archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    input_glob = str(tmp_path / "*.gz")
    output_dir = str(tmp_path / "out")
    with pytest.raises(PySparkException, match="is damaged after 1 records"):
        warc.normalise_archives(spark, input_glob, output_dir)
    assert not list(tmp_path.glob("out/[!.]*"))
    reports = warc.normalise_archives(
        spark, input_glob, output_dir, strict=False
    ).collect()
    assert [(row.n_records, bool(row.error)) for row in reports] == [(1, True)] * 4
    assert [row.payload for row in warc.read_records(spark, output_dir).collect()] == [
        b"fine"
    ] * 4
