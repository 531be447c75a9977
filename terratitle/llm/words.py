"""Cutting many texts into words at once, with numpy on the bytes of an Arrow column.

Separators are ASCII bytes, so words stay valid UTF-8.  Only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 8 << 20
IN_WORD, SPACE, BREAK = 0, 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def separators(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte does: part of a word, a space between words, or a break that also ends a piece."""
    kinds = np.full(256, IN_WORD, np.uint8)
    kinds[list(spaces)], kinds[list(breaks)] = SPACE, BREAK
    return kinds


class Words(NamedTuple):
    """Words in text order: their number in ``known``, their text's row and their piece, which never spans texts."""

    word: np.ndarray
    row: np.ndarray
    piece: np.ndarray
    known: pa.Array


def slices(texts: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """(first row, rows) of consecutive parts with at most ``most`` bytes each, or a single longer text."""
    ends = _offsets(texts)[1:].astype(np.int64)
    first = 0
    while first < len(ends):
        before = int(ends[first - 1]) if first else int(_offsets(texts)[0])
        after = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield first, after - first
        first = after


def split_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """All words of a string column without NULLs."""
    offsets = _offsets(texts).astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kind = kinds[raw]
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = kind == IN_WORD
    begins, ends = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]  # a text ends a word without a separator
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    row = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(kind == BREAK), starts) + row
    places = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    letters = _LOWER[raw[inside[:-1]]]
    cut = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(letters))
    coded = cut.dictionary_encode()
    return Words(coded.indices.to_numpy(), row, piece, coded.dictionary)


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1]
