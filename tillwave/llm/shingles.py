"""Word shingles and MinHash values of texts, computed for many texts at once."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
_WORD = re.compile(r"\w+")
_EMPTY = np.zeros(0, dtype=np.uint64)


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (multiply and fold, twice)."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(32))


def words(text: str) -> list[str]:
    """Runs of letters, digits and underscores, in lower case."""
    return _WORD.findall(text.lower())


def shingle_codes(texts: list[str], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all shingles of ``size`` words, in text order, and where each text starts.

    Text ``i`` has the codes from ``starts[i]`` up to ``starts[i + 1]``. A text of fewer
    words, but at least one, has one shingle of all its words; a text without words none.
    """
    lists = [words(t) for t in texts]
    counts = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    flat = np.empty(int(counts.sum()), dtype=object)
    flat[:] = list(chain.from_iterable(lists))
    if not len(flat):
        return _EMPTY, np.zeros(len(texts) + 1, dtype=np.int64)
    codes = pd.util.hash_array(flat, categorize=False)
    ends = np.cumsum(counts)
    first = ends - counts
    # The code of a shingle is a polynomial in its words' codes. Near a text's end the
    # windows would reach into the next text; those places are not kept.
    joined = np.zeros(len(codes), dtype=np.uint64)
    for step in range(size):
        joined *= np.uint64(0x100000001B3)
        joined[:len(codes) - step] += codes[step:]
    short = (counts < size) & (counts > 0)
    for i in np.flatnonzero(short):
        code = int(counts[i])
        for word in codes[first[i]:ends[i]]:
            code = (code * 0x100000001B3 + int(word)) % (1 << 64)
        joined[first[i]] = code
    sizes = np.where(short, 1, np.maximum(counts - size + 1, 0))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(starts[-1]) + np.repeat(first - starts[:-1], sizes)
    return _mixed(joined[place]), starts


def permutations(count: int) -> np.ndarray:
    """Odd multipliers, one per MinHash function; the same for every run and machine."""
    codes = _mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return codes | np.uint64(1)


def minhashes(codes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """Matrix of 32-bit MinHash values, one row per range of ``codes``.

    Range ``i`` runs from ``starts[i]`` to ``starts[i + 1]``; empty ranges get all ones.
    """
    sizes = np.diff(starts)
    full = np.flatnonzero(sizes)
    out = np.full((len(sizes), count), 0xFFFFFFFF, dtype=np.uint32)
    if len(full):
        at = starts[:-1][full]
        for k, multiplier in enumerate(permutations(count)):
            values = ((codes * multiplier) >> np.uint64(32)).astype(np.uint32)
            out[full, k] = np.minimum.reduceat(values, at)
    return out
