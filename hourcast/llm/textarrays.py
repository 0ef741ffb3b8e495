"""Batches of text as numpy arrays: byte views, word spans and word hashes.

Words are maximal runs of bytes other than the space and U+0009 to U+000D. In
UTF-8 these bytes never occur inside another character, so bytes can be split
without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Everything but ASCII letters, digits and the bytes of other characters.
MARKS = np.ones(256, bool)
MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``max_bytes`` of text, or a single row."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def edges(offsets: np.ndarray, size: int) -> np.ndarray:
    """True at the first byte of every non-empty row."""
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    return first[:size]


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per row the range of its words; ``blank`` marks bytes between words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~blank[data]
    cut = edges(offsets, len(data))
    cut[1:] |= ~solid[:-1]
    starts = np.flatnonzero(solid & cut)
    last = np.ones(len(data), bool)
    last[:-1] = ~solid[1:] | edges(offsets, len(data))[1:]
    ends = np.flatnonzero(solid & last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(1 << int(size - 1).bit_length() if size > 1 else 1, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal bytes in any batch.

    Prefix sums of a polynomial give every span's hash in constant time.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("base", _BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("inverse", _BASE_INVERSE, len(data))[starts])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each row, and the row of each.

    A row with fewer words has its whole sequence as one shingle; a row without
    words has none.
    """
    counts = np.diff(bounds)
    code = np.zeros(len(words), np.uint64)
    inside = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    left = np.repeat(counts, counts) - inside
    for step in range(size):
        there = np.flatnonzero(left > step)
        code[there] = code[there] * np.uint64(0xD6E8FEB86659FD93) + words[there + step] + np.uint64(1)
    whole = (left >= size) | (inside == 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    return mix(code[whole]), rows[whole]
