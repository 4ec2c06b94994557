"""Tests for the built-in corpus queries, run against the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest

from starsift.llm import queries
from starsift.llm.__main__ import main
from tests.comparing import assert_same_rows
from tests.llm.test_byte_bpe import make_reference_encoder
from tests.llm.test_passage_dedup import brute_force_dedup
from tests.llm.test_quality_rules import reference_statistics
from tests.llm.test_warc import digest
from tests.samples import read_rows


def read_rows_by_id(folder, table):
    return {row["doc_id"]: row for row in read_rows(folder, table)}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.top_k_search, queries.TOP_K_SEARCH_SQL),
        (queries.near_dedup, queries.NEAR_DEDUP_SQL),
    ],
    ids=["top-k search", "near duplicates"],
)
def test_matches_sql(spark, medium_folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_folder}/{name}.parquet").to_view(name)
        expected = connection.sql(statement)
        result = query(spark, medium_folder)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_line_dedup_removes_duplicate_lines(spark, small_folder):
    rows = queries.line_dedup(spark, small_folder).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line]
    docs = read_rows(small_folder, "documents")
    input_lines = {line for doc in docs for line in doc["text"].split("\n")}
    assert len(set(lines)) == len(lines) > 0.9 * len(input_lines)
    assert set(lines) < input_lines


def test_language_id_accuracy_on_held_out_docs(spark, medium_folder):
    docs = read_rows_by_id(medium_folder, "documents")
    rows = queries.language_id(spark, medium_folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in sorted(docs)
    ]
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_error_rates_on_held_out_docs(spark, medium_folder):
    labels = read_rows_by_id(medium_folder, "labels")
    rows = queries.toxicity(spark, medium_folder).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter(
        (labels[row.doc_id]["toxic"], row.predicted) for row in eval_rows
    )
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_warc_round_trip_preserves_all_pages(spark, medium_folder):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_rows(medium_folder, "pages"), key=lambda page: page["page_id"]
    ):
        payload = page["html"].encode()
        page_id = page["page_id"]
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest(payload), *record_fields))
    assert_same_rows(queries.warc_round_trip(spark, medium_folder), expected)


def test_quality_rules_agree_with_labels(spark, medium_folder):
    docs = read_rows_by_id(medium_folder, "documents")
    labels = read_rows_by_id(medium_folder, "labels")
    rows = queries.quality_rules(spark, medium_folder).collect()
    assert all(
        row[1:6] == reference_statistics(docs[row.doc_id]["text"]) for row in rows
    )
    eval_rows = [row for row in rows if row.doc_id in labels and row.n_words >= 50]
    assert sum(
        row.kept == labels[row.doc_id]["quality"] for row in eval_rows
    ) >= 0.97 * len(eval_rows)


def test_bpe_digests_match_tiktoken(spark, small_folder):
    encode = make_reference_encoder(queries.read_vocabulary(spark))
    expected = []
    for doc_id, doc in read_rows_by_id(small_folder, "documents").items():
        token_ids = encode(doc["text"])
        serialized_ids = ",".join(map(str, token_ids))
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(serialized_ids.encode()),
                sha256(doc["text"].encode()),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, small_folder), expected)


def test_source_mix_meets_targets_within_tolerance(spark, medium_folder):
    mix_pdf = queries.source_mix(spark, medium_folder).toPandas()
    source_totals = mix_pdf.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert source_totals.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.05
    )
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()


def test_cli_writes_result_to_parquet(spark, small_folder, tmp_path):
    main(["quality_rules", small_folder, f"{tmp_path}/result"])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(result, queries.quality_rules(spark, small_folder).collect())


def test_passage_dedup_matches_brute_force(spark, small_folder):
    texts = {
        doc_id: doc["text"]
        for doc_id, doc in read_rows_by_id(small_folder, "documents").items()
    }
    expected = []
    for doc_id, n_spans, deduplicated in brute_force_dedup(texts.items(), 200):
        n_bytes = len(texts[doc_id].encode())
        deduplicated = bytes.fromhex(deduplicated)
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                n_spans,
                sha256(deduplicated),
            )
        )
    assert_same_rows(queries.passage_dedup(spark, small_folder), expected)
