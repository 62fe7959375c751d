"""Word and shingle hashes of whole texts, computed batch-wise on byte arrays.

Words are runs of ASCII letters and digits and of any characters beyond ASCII,
in lower case; everything else separates them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
_BASE = 0x9E3779B97F4A7C15 | 1
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * _M1
    x = x ^ (x >> np.uint64(27))
    x = x * _M2
    return x ^ (x >> np.uint64(31))


def groups(texts: list[str | None], most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts with about ``most`` characters each (a longer text stands alone)."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with about ``most`` bytes of text at a time, so that few of them are Python objects at once."""
    for batch in batches:
        total = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = done = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(total, done + most, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(total[stop - 1])


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in order, and the first word's index of each text (plus the end)."""
    parts = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    gap = _SEPARATOR[data]
    inside = ~gap
    starts = np.flatnonzero(inside & np.concatenate(([True], gap[:-1])))
    ends = np.flatnonzero(gap & np.concatenate(([False], inside[:-1])))
    if len(starts):
        # a word's polynomial hash is a difference of prefix sums, scaled to start at power 0
        powers = _powers(len(data))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)))
        hashes = mix((sums[ends] - sums[starts]) * _inverse_powers(starts))
    else:
        hashes = np.zeros(0, np.uint64)
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    return hashes, np.searchsorted(starts, offsets)


_KNOWN = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _grown(name: str, base: int, n: int) -> np.ndarray:
    have = _KNOWN[name]
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 1 << 64))
        have = np.concatenate((have, have * step))
    _KNOWN[name] = have
    return have


def _powers(n: int) -> np.ndarray:
    return _grown("up", _BASE, n)[:n]


def _inverse_powers(at: np.ndarray) -> np.ndarray:
    return _grown("down", pow(_BASE, -1, 1 << 64), int(at[-1]) + 1)[at]


def shingles(hashes: np.ndarray, firsts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text of each. A shorter text
    with any word gives one shingle of all its words."""
    n = np.diff(firsts)
    out = np.zeros(len(hashes), np.uint64)
    owner = np.repeat(np.arange(len(n)), n)
    left = np.repeat(firsts[1:], n) - np.arange(len(hashes))  # words from here to the text's end
    for k in range(width):
        there = hashes[k:] * np.uint64(2 * k + 3)
        out[: len(there)] += np.where(left[: len(there)] > k, mix(there), np.uint64(0))
    first = np.zeros(len(hashes), bool)
    first[firsts[:-1][n > 0]] = True
    keep = (left >= width) | (first & (np.repeat(n, n) < width))
    return out[keep], owner[keep]
