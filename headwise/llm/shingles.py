"""Word shingles and MinHash signatures of texts, computed inside tasks."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd

#: Odd multiplier that joins the word hashes of one shingle.
JOIN = np.uint64(0x9E3779B97F4A7C15)
#: Shingles whose minima are taken at once.
BLOCK = 16_384


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z lower-cased, in order.

    Words are runs of bytes other than space and the five ASCII control
    characters from tab to carriage return; bytes methods follow that rule.
    """
    return _hash(text.lower().split() if text else [])


def _hash(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def _join(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    joined = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for offset in range(size):
        joined = joined * JOIN + words[offset:offset + len(joined)]
    return joined


def shingle_sets(texts: Iterable[bytes | None], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of all runs of ``size`` words of each text, one
    text after the other, and how many each text has.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.  Short texts cost far less together than alone.
    """
    words, ends = [], [0]
    for text in texts:
        words += text.lower().split() if text else []
        ends.append(len(words))
    words = _hash(words)
    joined, runs = _join(words, size), []
    for start, end in pairwise(ends):
        run = joined[start:end - size + 1] if end - start >= size else _join(words[start:end], end - start)[:end - start]
        run.sort()
        runs.append(run)
    return distinct(np.concatenate([np.empty(0, np.uint64), *runs]), np.array([len(run) for run in runs], np.int64))


def distinct(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted lists that lie one after the other, and their sizes, without repeated values."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.bincount(owner[new], minlength=len(sizes))


def jaccard_at_least(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` hundredths of their union."""
    small, large = sorted((len(left), len(right)))
    if small == 0 or 100 * small < percent * large:
        return False
    both = np.concatenate((left, right))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (small + large - common)


class MinHasher:
    """Minima of many universal hash functions over a shingle set, in bands."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        random = np.random.default_rng(seed)
        count = bands * rows
        self.bands, self.rows = bands, rows
        self.scale = (random.integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.shift = random.integers(0, 2**32, count, np.uint32)[:, None]
        self.mix = random.integers(0, 2**63, (bands, rows), np.uint64) | np.uint64(1)
        self.salt = random.integers(0, 2**63, bands, np.uint64)

    def minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row for each set, with a minimum for each hash function.

        The sets lie one after the other in ``shingles``; the minima of an
        empty set are the largest number.
        """
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        best = np.full((len(sizes), len(self.scale)), 0xFFFFFFFF, np.uint32)
        full = np.flatnonzero(sizes)
        ends = np.cumsum(sizes)[full]
        starts = ends - sizes[full]
        first = 0
        while first < len(full):  # a block of sets stays in the processor's cache
            last = max(first + 1, np.searchsorted(ends, starts[first] + BLOCK, "right"))
            part, places = values[starts[first]:ends[last - 1]], starts[first:last] - starts[first]
            best[full[first:last]] = np.array([np.minimum.reduceat(part * scale + shift, places) for scale, shift in zip(self.scale, self.shift)]).T
            first = last
        return best

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One signed 64-bit key for each set and band; equal keys mean equal bands."""
        parts = minima.reshape(-1, self.bands, self.rows).astype(np.uint64) + np.uint64(1)
        keys = (parts * self.mix).sum(axis=2, dtype=np.uint64) + self.salt
        keys ^= keys >> np.uint64(29)
        return (keys * JOIN).view(np.int64)
