"""Tokenizer ids of whole texts, with each distinct word encoded once.

Tokenizers that never merge across the start of a word give a text the ids of its
words in a row. Texts repeat their words, so a task encodes each distinct word
once and puts the ids together with array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from marketlens.llm.arrays import hash_spans


def word_pieces(data: np.ndarray, offsets: np.ndarray, white: np.ndarray, glue: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut all rows in front of every run of ``white`` bytes.

    Returns start and end of each piece and where each row's pieces begin. Pieces
    cover all bytes. There is no cut after a character of ``glue`` (its UTF-8 bytes
    as one number, first byte highest).
    """
    space = white[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    at = np.flatnonzero(cut)
    if glue:
        after = at[(at > 2) & (data[at - 1] >= 0x80)]
        last = data[after - 3].astype(np.int64) << 16 | data[after - 2].astype(np.int64) << 8 | data[after - 1]
        cut[after[np.isin(last, [g for g in glue if g > 0xFFFF]) | np.isin(last & 0xFFFF, [g for g in glue if g <= 0xFFFF])]] = False
        early = at[(at == 2)]
        cut[early[[int(data[p - 2]) << 8 | int(data[p - 1]) in glue for p in early]]] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)


def ragged(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes of the runs ``first[i] .. first[i] + counts[i]``, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class WordIds:
    """Encodes pieces of text and keeps the ids of up to ``limit`` distinct ones."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 1 << 20):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = self.counts = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each piece has."""
        if len(starts) == 0:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        codes, keys = pd.factorize(hash_spans(data, starts, ends))
        if len(self.keys) > self.limit:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = at == len(self.keys)
        new[~new] = self.keys[at[~new]] != keys[~new]
        if new.any():
            example = np.empty(len(keys), np.int64)
            example[codes] = np.arange(len(codes))
            raw = data.tobytes()
            ids = self.encode([raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in example[new]])
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for each in ids for i in each), np.int32, int(counts.sum()))
            first = len(self.pool) + np.cumsum(counts) - counts
            self.pool = np.concatenate([self.pool, flat])
            every = np.concatenate([self.keys, keys[new]])
            order = np.argsort(every)
            self.keys = every[order]
            self.first = np.concatenate([self.first, first])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
        entry = np.searchsorted(self.keys, keys)[codes]
        counts = self.counts[entry]
        return self.pool[ragged(self.first[entry], counts)], counts
