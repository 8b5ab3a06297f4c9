"""NumPy helpers over whole Arrow batches of text.

Words, shingles and hashes of thousands of documents are computed by a few array
operations on the batch's own UTF-8 buffer, without one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; small enough for the CPU's caches.
SLICE_BYTES = 1 << 18
#: Text bytes and rows handled at once by operators that keep arrays per batch.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 256

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that end at white space.
SPACED_WORD = ~WHITE
#: The same bytes with A-Z mapped to a-z.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(length, _BASE, np.uint64)
    down = np.full(length, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    high = x >> np.uint64(30)
    x ^= high
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= np.right_shift(x, np.uint64(27), out=high)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= np.right_shift(x, np.uint64(31), out=high)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def chunks(batch: pa.RecordBatch, column: str, rows: int = CHUNK_ROWS, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with bounded rows and text (a longer text stands alone)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, length in enumerate(lengths):
        if i > start and (i - start >= rows or total + length > size):
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(length)
    if len(lengths) > start:
        yield batch.slice(start)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and where each row's words begin in that list."""
    inside = word_bytes[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    edges = distinct(offsets[(offsets > 0) & (offsets < len(data))])
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    codes, i = _byte_codes(), 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
        high = ends[j - 1]
        size = SLICE_BYTES if high - low <= SLICE_BYTES else 1 << int(high - low).bit_length()
        up, down = _powers(size)
        sums = np.empty(high - low + 1, np.uint64)
        sums[0] = 0
        np.cumsum(codes[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[np.minimum(s, size - 1)] + (e - s).astype(np.uint64)
        i = j
    return mix(out, seed)


def word_shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each row, and each one's row.

    A row with fewer words gives its whole sequence as one shingle; a row
    without words gives none.
    """
    counts = np.diff(first)
    rows = np.arange(len(counts))
    factors = [mix(np.array([j + 1], np.uint64), 77)[0] | np.uint64(1) for j in range(size)]
    windows = max(0, len(words) - size + 1)
    sums = np.zeros(windows, np.uint64)
    for j in range(size):
        sums += words[j : j + windows] * factors[j]
    left = np.repeat(first[1:], counts)[:windows] - np.arange(windows)
    whole = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    few = np.zeros(len(short), np.uint64)
    for j in range(size - 1):
        has = counts[short] > j
        few[has] += words[first[short[has]] + j] * factors[j]
    few += counts[short].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return mix(np.concatenate([sums[whole], few])), np.concatenate([np.repeat(rows, counts)[:windows][whole], short])


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, cut to 56 bits, sorted within each row, and each one's row (under 256 rows)."""
    keyed = distinct((rows.astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8)))
    return keyed & np.uint64((1 << 56) - 1), (keyed >> np.uint64(56)).astype(np.int64)
