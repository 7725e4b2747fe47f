"""Helpers over the words of one text, given as UTF-8 bytes.

`bytes.split()` without an argument splits at exactly the ASCII white space characters (space and
U+0009 to U+000D), which is the word rule of every operator in this package that speaks of words.
"""

from __future__ import annotations

import numpy as np


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of `n` words lie in a window of `width` words that begins at one of `starts`."""
    edges = np.zeros(n + 1, np.int32)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.cumsum(edges[:-1]) > 0


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs of true values, as (start, end) with the end exclusive."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def repeated_words(words: list[bytes], width: int) -> int:
    """Words inside windows of `width` words whose sequence occurs twice or more in the text."""
    n = len(words)
    if n <= width:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
    key, size = ids[: n - width + 1], len(number)
    for j in range(1, width):
        if size * len(number) >= 2**63:  # number the distinct prefixes anew, so that keys stay exact
            distinct, key = np.unique(key, return_inverse=True)
            size = len(distinct)
        key = key * len(number) + ids[j : n - width + 1 + j]
        size *= len(number)
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    return int(covered(np.flatnonzero(count[place] > 1), width, n).sum())
