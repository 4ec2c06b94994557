"""Encode batches of texts as flat arrays of letters for character-level models."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

WORD_SEPARATOR = 0


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 bytes to strings, using the replacement character for invalid sequences."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def encode_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-case code points of all words, with one ``WORD_SEPARATOR`` after each word.

    A word is a run of letters and combining marks. Also returns the encoded length of each text.
    """
    joined = (" ".join(texts) + " ").encode("utf-32-le")
    letters = _build_lowercase_table()[np.frombuffer(joined, np.uint32)]
    keep_mask = letters != WORD_SEPARATOR
    keep_mask[1:] |= letters[:-1] != WORD_SEPARATOR
    lengths = np.array([len(text) + 1 for text in texts])
    return letters[keep_mask], np.add.reduceat(
        keep_mask, lengths_to_offsets(lengths), dtype=np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths) - lengths


@cache
def _build_lowercase_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, WORD_SEPARATOR, np.uint32)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table
