"""Byte-level views of Arrow text columns: word spans and polynomial hashes.

Everything works on the UTF-8 bytes of a whole batch at once.  Texts stay
separate: no word, hash or window reaches over the end of a text.  A null
text reads as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # text handled at once; working arrays take about 40 times as much
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the byte values inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
LETTER_OR_DIGIT = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: A random 64-bit value for each byte; A-Z share the values of a-z.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts as they do."""
    data = np.ascontiguousarray(data)
    return np.ndarray((max(len(data) - 7, 0),), ">u8", data, strides=(1,))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets where each row begins and the last ends."""
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        _, at = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


_POWERS: dict[bool, np.ndarray] = {}  # of this Python process


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """BASE to the power of 0, 1, ... (or of its inverse), modulo 2^64."""
    if inverse not in _POWERS or len(_POWERS[inverse]) < size:
        factors = np.full(max(size, SLICE_BYTES) + 1, BASE_INVERSE if inverse else BASE)
        factors[0] = 1
        _POWERS[inverse] = np.multiply.accumulate(factors)
    return _POWERS[inverse][:size]


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Polynomial hashes of every prefix of ``data``, the empty one first."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings from ``start`` to ``end``; equal strings have equal hashes."""
    return (prefix[end] - prefix[start]) * powers(len(prefix), inverse=True)[start]


class Words(NamedTuple):
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # 64-bit hash of the word with A-Z in lower case
    first: np.ndarray  # number of the first word of each text, and the number of all words


def words_of(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """The words (longest runs of ``word_bytes``) of all texts in a column."""
    data, offsets = text_buffer(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[:-1][np.diff(offsets) > 0]
    before[edges] = False
    after[edges[1:] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    hashes = mix(span_hashes(prefix_hashes(data, FOLDED_VALUES), start, end))
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` word hashes (runs over text ends included)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = out * BASE + words[k:len(words) - n + 1 + k]
    return mix(out)
