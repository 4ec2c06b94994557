import numpy as np
import pytest

from starsift.llm.near_dedup import (
    OnePermutationMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_passed_through,
    docs_frame,
    apply_random_edits,
    cluster_similar_sets,
    random_text,
    with_clashing_columns,
)


def shingles(text):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def test_matches_brute_force(spark, rng, as_if_large):
    base_text = random_text(rng, 150)
    passage = random_text(rng, 80)
    edit_chain = [random_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(150)
    ] + edit_chain
    texts += [f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(60)]
    texts += [
        "a b c d e f g",
        "A b\tc d\ne f g H",
        "É x",
        "é x",
        "x\xa0y",
        "x y",
        "X  Y",
    ]
    rng.shuffle(texts)
    shingle_sets = [shingles(text) for text in texts]
    roots = enumerate(cluster_similar_sets(shingle_sets, 0.75))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots
    ]
    assert_same_rows(
        cluster_near_duplicates(docs_frame(spark, enumerate(texts))), expected
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    generator = np.random.default_rng(size)
    hasher = OnePermutationMinHash(240)
    estimates = []
    for _ in range(200):
        hashes = generator.integers(0, 1 << 64, size, np.uint64)
        full_sig, subset_sig = (
            hasher.signature(np.sort(h)) for h in (hashes, hashes[: size * 3 // 4])
        )
        assert set(full_sig) <= set(hashes)
        estimates.append(np.mean(full_sig == subset_sig))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.015)
    assert np.std(estimates) < 0.05


def make_edge_case_rows(rng):
    long_text = random_text(rng, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "twice over"),
        (4, "twice over"),
        (5, "Twice over"),
    ]
    rows += [(None, "twice  over"), (None, "no id"), (5, "same id")]
    return [*rows, (7, long_text), (6, apply_random_edits(rng, long_text, 200))]


def test_edge_cases(spark, rng):
    expected = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (4, 1, 4, True),
    ]
    expected += [
        (5, 1, 4, False),
        (None, 1, 4, False),
        (None, 1, None, True),
        (5, 1, 5, True),
    ]
    expected += [(7, 99_996, 6, False), (6, 99_996, 6, True)]
    docs = with_clashing_columns(docs_frame(spark, make_edge_case_rows(rng)))
    assert_same_rows(cluster_near_duplicates(docs), expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, rng):
    deduplicated = drop_near_duplicates(
        with_clashing_columns(docs_frame(spark, make_edge_case_rows(rng)))
    )
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (None, 1, 2, 3, 4, 5, 6)],
    )
    assert_passed_through(deduplicated)


def test_empty_input(spark):
    assert cluster_near_duplicates(docs_frame(spark, [])).collect() == []
