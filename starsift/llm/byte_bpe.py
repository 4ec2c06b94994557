"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

The encoder never applies the merges to a whole piece of text. A token sequence is the BPE encoding
of its bytes if and only if every adjacent pair re-encodes to the same pair. The encoder therefore
picks the longest token compatible with the previous one and backtracks on dead ends. Each position
can be a dead end only once, so the running time is linear in the length of the piece.
"""

import base64
import itertools
import math
from array import array
from collections import deque
from collections.abc import Mapping
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.letters import decoded
from starsift.llm.rows import encode_utf8, expand_struct
from starsift.sources.files import Files
from starsift.workers import make_arrow_udf, release_freed_memory

# Standard pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker cache limits: token pairs, pieces, and the length of a cached piece. The caches are
# flat arrays. Python objects would be several times larger, and the worker would retain their
# memory when it is reused for other jobs.
_MEMO_PAIRS = 1 << 20
_MEMO_PIECES = 1 << 18
_MEMO_CHARS = 64
_BLOCK_PIECES = 1 << 14

# Sentinel id that precedes the first token.
_START = -1
# Larger than any id so that pair keys are unique, and irregular so that they distribute evenly.
_PAIR_STRIDE = 0x9E3779B1

_ROUND_TRIP = "struct<token_ids: array<int>, decoded: binary>"

# Linked-list node: a token's id and length, and the longest token that is a proper prefix of it.
type _Match = tuple[int, int, _Match] | None


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if min(ranks.values()) < 0:
            raise ValueError("ranks must not be negative")
        # The automaton operates on characters, and Latin-1 maps each byte to exactly one.
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.pattern = pattern

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file that has a base64 token and its rank on each line."""
        lines = filter(None, map(str.split, Files(spark).read_text(path).splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 texts as token ids."""
        # Arrow would otherwise retain the temporary buffers of several earlier calls.
        release_freed_memory()
        split = partial(regex.compile(self.pattern).findall, concurrent=False)
        pieces = pa.array(
            map(split, decoded(texts)), pa.list_(pa.string()), size=len(texts)
        )
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encoder.encode(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode id sequences to bytes, or to null if a sequence is null or has an unknown id."""
        ids, tokens = self._tokens_by_id
        flat_tokens = tokens.take(pc.index_in(sequences.flatten(), ids))
        ends = np.cumsum(sequences.value_lengths().fill_null(0))
        lists = pa.ListArray.from_arrays(
            np.append(0, ends), flat_tokens, mask=sequences.is_null()
        )
        return pc.binary_join(lists, b"")

    @cached_property
    def _encoder(self) -> "_RecentPieces":
        return _RecentPieces(_Backtracker(self.ranks))

    @cached_property
    def _tokens_by_id(self) -> tuple[pa.Array, pa.Array]:
        tokens = [token.encode("latin-1") for token in self.ranks]
        return pa.array(self.ranks.values(), pa.int32()), pa.array(tokens)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``: the encoding of the full text, without special tokens.

    Null and empty texts produce no tokens, and invalid UTF-8 becomes replacement characters. Rows
    are encoded independently, so duplicates are preserved. Equal ranks merge leftmost first. An
    existing ``token_ids`` column is overwritten, and other columns pass through.
    """
    spark = docs.sparkSession
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    encode_udf = make_arrow_udf(
        spark, lambda texts: vocab_bc.value.encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(encode_utf8(text_col)))


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the token ids decoded to bytes, or null if any id is null or unknown."""
    spark = rows.sparkSession
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    decode_udf = make_arrow_udf(spark, lambda ids: vocab_bc.value.decode(ids), "binary")
    return rows.withColumn("decoded", decode_udf(F.col(ids_col)))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode` to use one Python worker per task instead of two."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocab_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocab_bc.value.decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_arrow_udf(docs.sparkSession, encode_and_decode, _ROUND_TRIP)
    return expand_struct(docs, round_trip_udf(encode_utf8(text_col)))


class _RecentPieces:
    """FIFO cache of the token ids of short pieces, stored and evicted in blocks."""

    def __init__(self, backtracker: "_Backtracker"):
        self._backtracker = backtracker
        self._empty = self._work_out(pa.array([], pa.string()))
        self._blocks = deque([self._empty], maxlen=_MEMO_PIECES // _BLOCK_PIECES)

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Expects distinct pieces."""
        cache = pa.Table.from_batches(self._blocks)
        hits = cache.filter(pc.is_in(cache["piece"], pieces))
        misses = self._work_out(
            pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))
        )
        self._remember(
            misses.filter(pc.less_equal(pc.utf8_length(misses["piece"]), _MEMO_CHARS))
        )
        encoded = pa.concat_batches([*hits.to_batches(), misses])
        return encoded["ids"].take(pc.index_in(pieces, encoded["piece"]))

    def _remember(self, rows: pa.RecordBatch) -> None:
        while len(rows):
            if len(self._blocks[-1]) == _BLOCK_PIECES:
                self._blocks.append(self._empty)
            n_free = _BLOCK_PIECES - len(self._blocks[-1])
            self._blocks[-1], rows = (
                pa.concat_batches([self._blocks[-1], rows[:n_free]]),
                rows[n_free:],
            )

    def _work_out(self, pieces: pa.Array) -> pa.RecordBatch:
        ids = list(map(self._backtracker.encode, pieces.to_pylist()))
        return pa.record_batch(
            {"piece": pieces, "ids": pa.array(ids, pa.list_(pa.int32()))}
        )


class _Backtracker:
    """Backtracking BPE encoder for one piece of text. Tokens are represented as Latin-1 strings."""

    def __init__(self, ranks: Mapping[str, int]):
        self._ranks = ranks
        self._reach = max(map(len, ranks))
        self._tokens = {rank: token for token, rank in ranks.items()}
        # Direct-mapped cache. Each id pair has a positive key, and its slot stores that key if the
        # tokens are compatible, or its negation if not. A collision overwrites the older entry.
        self._verdicts = array("q", [0]) * _MEMO_PAIRS
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        # Maps each path through the automaton to the longest token that is a prefix of it.
        self._longest: dict[str, _Match] = {"": None}
        for token in sorted(ranks):
            self._automaton.add_word(token)
            match = None
            for length in range(1, len(token)):
                match = self._longest.setdefault(token[:length], match)
            self._longest[token] = ranks[token], len(token), match

    def encode(self, piece: str) -> list[int]:
        data = piece.encode().decode("latin-1")
        # A piece that is already in the vocabulary encodes to a single token.
        return [self._ranks[data]] if data in self._ranks else self._ids(data)

    def _ids(self, data: str) -> list[int]:
        prefix_len = self._automaton.longest_prefix
        longest = self._longest
        pair_cache = self._verdicts
        ids = [_START]
        backtrack_stack = []
        dead_ends = set()
        position = 0
        while lookahead := data[position : position + self._reach]:
            match = longest[lookahead[: prefix_len(lookahead)]]
            while True:
                while not match:
                    dead_ends.add(position)
                    position, match = backtrack_stack.pop()
                    ids.pop()
                token_id, length, match = match
                pair_key = (ids[-1] + 2) * _PAIR_STRIDE + token_id
                if abs(entry := pair_cache[pair_key % _MEMO_PAIRS]) != pair_key:
                    entry = (
                        pair_key if self._stay_apart(ids[-1], token_id) else -pair_key
                    )
                    pair_cache[pair_key % _MEMO_PAIRS] = entry
                if entry > 0 and position + length not in dead_ends:
                    break
            backtrack_stack.append((position, match))
            ids.append(token_id)
            position += length
        return ids[1:]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the pair re-encodes to the same tokens. ``left`` may be ``_START``."""
        tokens = [
            self._tokens[token_id] for token_id in (left, right) if token_id != _START
        ]
        parts = list("".join(tokens))
        get_rank = self._ranks.get
        while len(parts) > 1:
            ranks = [get_rank(a + b, math.inf) for a, b in itertools.pairwise(parts)]
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == tokens
