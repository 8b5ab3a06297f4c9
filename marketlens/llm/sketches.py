"""Similarity sketches by rounds of hashed bin placement.

Every coordinate of a sketch is one bin. In each of the first ``size`` rounds
every element falls into one hashed bin; the following rounds give one bin each
to all elements. A bin keeps its smallest value, and earlier rounds win. So
every bin of a non-empty set is filled after at most ``2 * size`` rounds, most
sets need one or two, and the share of equal coordinates of two sets estimates
their Jaccard similarity with the concentration of independent samples.
"""

from __future__ import annotations

import numpy as np

from marketlens.llm.arrays import mix

_EMPTY = np.uint64((1 << 64) - 1)


def fill_bins(elements: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Sketches (``n_rows`` x ``size``) of the sets whose elements (random 56-bit or 64-bit hashes) and row numbers are given.

    Rows without elements keep the largest value everywhere.
    """
    bins = np.full((n_rows, size), _EMPTY, np.uint64)
    open_rows, part, at = np.arange(n_rows), bins, rows * size
    factors = mix(np.arange(2 * size, dtype=np.uint64), 21) | np.uint64(1)
    # All rounds write to the same two arrays: new memory costs more than the arithmetic.
    hashed, place = np.empty(len(elements), np.uint64), np.empty(len(elements), np.int64)
    for turn in range(2 * size):
        if len(elements) == 0:
            break
        hashed, place = hashed[: len(elements)], place[: len(elements)]
        np.multiply(elements, factors[turn], out=hashed)
        hashed >>= np.uint64(32)
        hashed *= np.uint64(size)
        if turn < size:
            np.right_shift(hashed, np.uint64(32), out=place.view(np.uint64))
            place += at
        else:
            np.add(at, turn - size, out=place)
        hashed |= np.uint64(turn << 48)
        np.minimum.at(part.reshape(-1), place, hashed)
        still = part.max(axis=1) == _EMPTY
        rest = still[rows]
        # Full rows lose nothing in further rounds, so they are only sorted out when they are many.
        if 4 * np.count_nonzero(rest) <= 3 * len(rest):
            bins[open_rows] = part
            elements, rows = elements[rest], (np.cumsum(still) - 1)[rows[rest]]
            open_rows, part, at = open_rows[still], part[still], rows * size
    bins[open_rows] = part
    return bins


#: Low bits of a band's key that hold the number of the band.
BAND_BITS = 8


def band_keys(sketches: np.ndarray, bands: int, width: int) -> np.ndarray:
    """One 64-bit key per band of ``width`` coordinates; equal bands give equal keys.

    The lowest ``BAND_BITS`` bits of a key are the band's number.
    """
    out = np.zeros((len(sketches), bands), np.uint64)
    for j in range(width):
        out = mix(out + sketches[:, j : bands * width : width], j + 1)
    number = np.arange(bands, dtype=np.uint64)
    return (mix(out + number, 99) >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | number).astype(np.int64)


def short_codes(sketches: np.ndarray) -> np.ndarray:
    """16 bits of every coordinate, enough to estimate a similarity."""
    return (mix(sketches, 5) >> np.uint64(48)).astype(np.uint16)
