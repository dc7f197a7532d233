"""Texts of an Arrow column as numpy arrays: bytes, words and fingerprints.

A column of strings is one buffer of UTF-8 bytes with offsets. The helpers
here find words and fingerprint them over the whole buffer at once, so a task
never builds a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2^64
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_ROLL = np.uint64(0xD6E8FEB86659FD93)


def slices(batches, text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut into batches of about ``limit`` bytes of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry ends the last). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of text_bytes: an Arrow column of strings over the given bytes."""
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after another."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, kept between calls."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES * 5 // 4)
        inverse = np.uint64(pow(int(_STEP), -1, 2**64))
        for k, base in enumerate((_STEP, inverse)):
            row = np.full(size, base)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a fingerprint over all others."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each run of bytes: equal for equal runs, wherever they stand."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    up, down = _step_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII capitals made small."""
    return _LOWER[data]


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values of each text, whose entries start at ``first``; 0 for a text without any."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between separator bytes (ASCII white space unless another table is given).

    Returns their starts and ends in bytes, and the first word of each text (one more entry ends the last).
    """
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)  # a text starts here
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def windows(word_prints: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` words of one text.

    Returns the fingerprint of each run, the index of its first word, and the
    first run of each text (one more entry ends the last).
    """
    n = len(word_prints) - length + 1
    counts = np.maximum(np.diff(first) - length + 1, 0)
    if n <= 0 or counts.sum() == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(first), np.int64)
    rolled = word_prints[:n].copy()
    for k in range(1, length):
        rolled *= _ROLL
        rolled += word_prints[k:k + n]
    at = ragged_index(first[:-1], counts)
    return mix(rolled[at]), at, offsets_of(counts)
