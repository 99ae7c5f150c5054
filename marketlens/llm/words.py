"""Hashes of the words of many texts at once, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# One fixed random 64-bit value per byte, and an odd base for the polynomial.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
BLOCK_BYTES = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _block_words(data: np.ndarray, prefix: int | None, keep_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in a block of bytes."""
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    size = 1 << max(10, int(len(data)).bit_length())
    values = _BYTE_VALUES[data if keep_case else _LOWER[data]] * _powers(_BASE, size)[:len(data)]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    inverse = _powers(pow(_BASE, -1, 1 << 64), size)
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def text_words(texts: list[str | None], prefix: int | None = None,
               keep_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and where each text's words begin.

    Words stand between ASCII white space; only A-Z are lower-cased, unless ``keep_case``. Text i has
    the words ``bounds[i]:bounds[i + 1]``. With ``prefix`` only so many leading
    bytes of each word count. Bytes are read in blocks that end at
    white space, so memory stays bounded however long a text is.
    """
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    text_starts = np.cumsum([0] + [len(text) + 1 for text in encoded])
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end - 1]]:
            end += 1
        found, values = _block_words(data[at:end], prefix, keep_case)
        starts.append(found + at)
        hashes.append(values)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def groups_of_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of consecutive items whose sizes sum to ``most`` or less; a larger item is alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + most, "right")), start + 1)
        yield slice(start, end)
        start = end


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; a shorter text is one run, no words none."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs *= np.uint64(_BASE)
        runs += words[i:len(words) - width + 1 + i]
    runs = mix(runs)
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
