"""Hashes of a text's words and word shingles, computed on whole arrays of letters."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _letter_values() -> np.ndarray:
    """A random number for each code point, the same for A-Z and a-z."""
    points = np.arange(0x110000, dtype=np.uint64)
    points[65:91] += np.uint64(32)
    return mix(points + _PRIME)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number, and their inverses."""
    inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(n, x))) for x in (_PRIME, inverse))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def word_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first letter, letter after the last) of each word; only white space of ASCII parts words."""
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = (points > 32) | (points < 9) | ((points > 13) & (points < 32))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values from each start up to its end, wherever they stand."""
    powers, inverses = _powers(max(1 << 15, 1 << len(values).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(values * powers[: len(values)]))
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of the text, in order; A-Z count as a-z."""
    if not text:
        return np.zeros(0, np.uint64)
    points = code_points(text)
    return span_hashes(_letter_values()[points], *word_spans(points))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text's words make one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    hashes = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        hashes *= _PRIME
        hashes += words[k : len(words) - size + 1 + k]
    return mix(hashes)
