"""Tests for operator memory usage outside the executor heap. Texts and vocabularies are synthetic."""

import itertools
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import byte_bpe, toxicity
from starsift.workers import CHUNK_BYTES, make_arrow_udf
from tests.llm.corpus import random_text
from tests.llm.test_byte_bpe import encode_locally, make_reference_encoder

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def measure_memory(func):
    """Return the retained and peak bytes `func` allocates for Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


@pytest.fixture
def vocabulary():
    pairs = map(bytes, itertools.product(string.ascii_lowercase.encode(), repeat=2))
    tokens = [*(bytes([byte]) for byte in range(256)), *pairs]
    return byte_bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})


def test_scoring_full_batch_has_bounded_peak_memory(rng):
    texts = pa.array(
        [random_text(rng, 500).encode() for _ in range(CHUNK_BYTES // 3100)]
    )
    feature_ids = np.arange(0, 1 << 22, 100)
    model = toxicity.ToxicityModel(feature_ids, np.full(len(feature_ids), 0.1), -3.0)
    unbatched_scores = [model.scores(texts[n : n + 1])[0] for n in range(len(texts))]
    assert model.scores(texts).tolist() == unbatched_scores
    _, peak_bytes = measure_memory(lambda: model.scores(texts))
    assert peak_bytes < 12 * CHUNK_BYTES


def test_piece_cache_is_compact_and_avoids_python_objects(rng, vocabulary):
    encode_locally(vocabulary, ["warm up"])
    texts = [random_text(rng, 1000) for _ in range(20)]
    initial_arrow_bytes = pa.total_allocated_bytes()
    retained_bytes, _ = measure_memory(lambda: encode_locally(vocabulary, texts))
    assert retained_bytes < 10 * 20_000
    assert pa.total_allocated_bytes() - initial_arrow_bytes < 50 * 20_000


def test_cache_eviction_does_not_change_token_ids(rng, vocabulary, monkeypatch):
    for name, size in {
        "_MEMO_PAIRS": 8,
        "_MEMO_PIECES": 48,
        "_BLOCK_PIECES": 16,
    }.items():
        monkeypatch.setattr(byte_bpe, name, size)
    words = [*random_text(rng, 150).split(), "long" * 30]
    reference_encode = make_reference_encoder(vocabulary)
    for n_texts in [0, 1, 3, 40, 2] * 5:
        texts = [
            " ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(n_texts)
        ]
        assert encode_locally(vocabulary, texts) == list(map(reference_encode, texts))
        assert sum(map(len, vocabulary._encoder._blocks)) <= 48


def test_negative_ranks_are_rejected():
    with pytest.raises(ValueError, match="negative"):
        byte_bpe.Vocabulary({bytes([byte]): byte - 1 for byte in range(256)})


@pytest.mark.parametrize(("chosen", "expected"), [(None, "false"), ("true", "true")])
def test_vectored_reads_are_disabled_unless_explicitly_enabled(spark, chosen, expected):
    session = spark.newSession()
    if chosen:
        session.conf.set(VECTORED_READS, chosen)
    make_arrow_udf(session, lambda values: values, "long")
    assert session.conf.get(VECTORED_READS, None) == expected
