import random
import time

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import byte_bpe
from starsift.llm.queries import read_vocabulary
from tests.llm.corpus import (
    assert_passed_through,
    docs_frame,
    random_text,
    with_clashing_columns,
)
from tests.samples import frame


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


def make_reference_encoder(vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def by_merging(vocabulary):
    return make_reference_encoder(vocabulary)


def encode_locally(vocabulary, texts):
    return vocabulary.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


def test_edge_cases_match_tiktoken_and_round_trip(spark, rng, vocabulary, by_merging):
    texts = [
        None,
        "",
        " ",
        "It's  2 \n\n ok\t",
        "<|endoftext|>",
        "好吃😀 é\x00\x1c\x85\xa0x",
    ]
    texts += [random_text(rng, 200_000, "etaoinäé"), "twice", "twice"]
    docs = with_clashing_columns(docs_frame(spark, [(None, text) for text in texts]))
    result = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    rows = result.collect()
    assert [row.token_ids for row in rows] == [by_merging(text or "") for text in texts]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert_passed_through(result, "token_ids")
    assert byte_bpe.round_trip(docs, vocabulary).collect() == rows


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    text=st.text(st.characters(exclude_categories=("Cs", "Cn")))
    | st.text("aeinrst '.\n01")
)
def test_arbitrary_text_matches_tiktoken(vocabulary, by_merging, text):
    assert encode_locally(vocabulary, [text]) == [by_merging(text)]


@pytest.mark.parametrize("seed", range(5))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    vocabulary = byte_bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(500)]
    assert encode_locally(vocabulary, texts) == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_long_pretoken_encodes_in_linear_time(rng, vocabulary, by_merging):
    pretokens = ["a" * 200_001, "".join(rng.choices("aeinrst", k=200_000))]
    start = time.process_time()
    encoded = vocabulary.encode(pa.array([pretoken.encode() for pretoken in pretokens]))
    assert time.process_time() - start < 20
    assert vocabulary.decode(encoded).to_pylist() == [
        pretoken.encode() for pretoken in pretokens
    ]
    prefixes = [pretoken[:5001] for pretoken in pretokens]
    assert encode_locally(vocabulary, prefixes) == list(map(by_merging, prefixes))


def test_unknown_ids_decode_to_null(spark, vocabulary, by_merging):
    sequences = [None, [], [10**6], [5, None], by_merging("fine")]
    result = byte_bpe.decode(
        frame(spark, "token_ids array<int>", zip(sequences)), vocabulary
    )
    assert [row.decoded for row in result.collect()] == [None, b"", None, None, b"fine"]


def test_empty_input(spark, vocabulary):
    assert byte_bpe.encode(docs_frame(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary({b"a": 0})
