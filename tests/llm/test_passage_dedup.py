import itertools
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import passage_dedup, suffix_index
from starsift.llm.passage_dedup import (
    remove_passages_with_index,
    remove_repeated_passages,
)
from starsift.llm.suffix_index import SuffixIndex
from tests.comparing import assert_same_rows, executed_plan
from tests.llm.corpus import (
    assert_passed_through,
    docs_frame,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)


def brute_force_dedup(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + min_bytes]
        for text in texts
        for pos in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = bytearray([1]) * len(text)
        for pos in range(len(text) - min_bytes + 1):
            if counts[text[pos : pos + min_bytes]] > 1:
                keep_mask[pos : pos + min_bytes] = bytes(min_bytes)
        n_spans = sum(not value for value, _ in itertools.groupby(keep_mask))
        yield doc_id, n_spans, bytes(itertools.compress(text, keep_mask)).hex().upper()


def assert_matches_brute_force(result, rows, min_bytes):
    summary = result.selectExpr("doc_id", "size(removed_spans)", "hex(kept_bytes)")
    assert_same_rows(summary, brute_force_dedup(rows, min_bytes))


def test_repeated_passages_duplicates_and_edge_cases(spark, rng):
    passage = random_text(rng, 90, "aäbc好😀")
    long_text = random_text(rng, 30_000)
    at_min = "".join(rng.choices("xyz", k=200))
    below_min = "".join(rng.choices("xyz", k=199))
    texts = [
        f"{random_text(rng, 50)} {passage[rng.randrange(99) :]} {random_text(rng, 9)}"
        for _ in range(12)
    ]
    texts += [
        f"1{at_min}2",
        f"3{at_min}4",
        f"1{below_min}2",
        f"3{below_min}4",
        below_min[:99],
        below_min[99:] + "2",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 700),
        "q" * 200,
        "r" * 201,
        "ab " * 900 + "end",
    ]
    texts += [None, "", f"é{at_min[::-1]}é", f"©{at_min[::-1]}è"]
    duplicate_text = random_text(rng, 60)
    rows = [
        *enumerate(texts),
        (99, duplicate_text),
        (99, duplicate_text),
        (99, random_text(rng, 60)),
        (None, passage),
    ]
    result = remove_repeated_passages(with_clashing_columns(docs_frame(spark, rows)))
    assert_matches_brute_force(result, rows, 200)
    assert_passed_through(result, "kept_bytes")


def test_skewed_anchors_match_brute_force(spark, rng, monkeypatch, as_if_large):
    monkeypatch.setattr(passage_dedup, "CROWDED_SEEDS", 3)
    fragments = [random_text(rng, rng.randint(2, 12)) for _ in range(12)]
    rows = [(doc_id, "".join(rng.choices(fragments, k=4))) for doc_id in range(150)]
    result = remove_repeated_passages(
        docs_frame(spark, rows), min_bytes=90, n_batches=2
    )
    assert_matches_brute_force(result, rows, 90)


def test_index_compacts_levels_and_can_be_reopened(spark, rng, tmp_path):
    rows = [(doc_id, "".join(rng.choices("abcd", k=600))) for doc_id in range(20)]
    level_counts = []
    for start in range(0, 20, 4):
        index = SuffixIndex(spark, str(tmp_path), min_bytes=9, n_shards=2)
        index.add(docs_frame(spark, rows[start : start + 4]))
        level_counts.append(len(index.level_sizes))
    assert level_counts == [1, 2, 2, 3, 2]
    assert_matches_brute_force(
        remove_passages_with_index(docs_frame(spark, rows), index), rows, 9
    )
    assert not spark.catalog.listTables(pattern="suffix_array_*")
    with pytest.raises(ValueError, match="min_bytes=9"):
        SuffixIndex(spark, str(tmp_path))


def test_levels_are_scanned_without_shuffling_or_sorting(
    spark, rng, tmp_path, monkeypatch
):
    plans, original_scan = [], SuffixIndex._merge_scan

    def capture_plan_and_scan(index, batch):
        plans.append(executed_plan(original_scan(index, batch)))
        return original_scan(index, batch)

    monkeypatch.setattr(SuffixIndex, "_merge_scan", capture_plan_and_scan)
    index = SuffixIndex(spark, str(tmp_path), n_shards=3)
    for doc_id in range(2):
        index.add(docs_frame(spark, [(doc_id, random_text(rng, 900))]))
    assert "SortMergeJoin" in plans[1]
    assert "Exchange" not in plans[1] and "Sort [" not in plans[1]


@settings(deadline=None, database=None, derandomize=True)
@given(text=st.text("ab", min_size=40, max_size=300).map(str.encode))
def test_anchor_depends_only_on_window_content(text):
    window_anchors = [
        (pos, anchor - pos)
        for anchor, start, end in suffix_index._find_anchors(text, 40, 16)
        for pos in range(start, end - 39)
    ]
    expected_offsets = [
        next(suffix_index._find_anchors(text[pos : pos + 40], 40, 16))[0]
        for pos, _ in window_anchors
    ]
    assert (
        window_anchors == list(enumerate(expected_offsets))
        and len(window_anchors) == len(text) - 39
    )


def test_empty_input(spark):
    assert remove_repeated_passages(docs_frame(spark, []), n_batches=3).collect() == []
