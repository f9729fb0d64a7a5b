"""Encode texts as arrays of lowercase letters, for operators that ignore digits and punctuation."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLANK = 0


class EncodedLetters(NamedTuple):
    """The concatenated, dictionary-encoded letters of a batch of texts.

    Attributes:
        alphabet: The distinct code points in ascending order. The first is a space.
        symbols: For each character, its index in the alphabet.
        owners: For each character, the index of its source text.
    """

    alphabet: np.ndarray
    symbols: np.ndarray
    owners: np.ndarray


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def extract_letters(texts: pa.Array) -> EncodedLetters:
    """Keep letters and combining marks, with one space between words and at both ends of a text."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    distinct = np.flatnonzero(np.bincount(code_points))
    alphabet, indices = np.unique(
        [_normalize_code_point(cp) for cp in distinct], return_inverse=True
    )
    symbol_lookup = np.zeros(distinct[-1] + 1, np.int32)
    symbol_lookup[distinct] = indices
    symbols = symbol_lookup[code_points]

    offsets = np.cumsum([0, *map(len, padded[:-1])])
    keep_mask = symbols != BLANK
    keep_mask[1:] |= symbols[:-1] != BLANK
    keep_mask[offsets] = True
    lengths = np.add.reduceat(keep_mask, offsets, dtype=np.int64)
    text_ids = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)
    return EncodedLetters(alphabet, symbols[keep_mask], text_ids)
