"""Words of Arrow text columns as 64-bit hashes, computed for many documents at once with numpy.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed and carriage
return; the letters A-Z count as a-z. Two words are the same when their 64-bit hashes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
"""Text handled at once: whole documents up to this size together, a longer one alone. Hashing takes many times as much memory."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the rolling hash's base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(n - 1, BLOCK_BYTES).bit_length()
        steps = np.full((2, size), [[_STEP], [_STEP_BACK]], np.uint64)
        steps[:, 0] = 1
        _powers = tuple(np.cumprod(steps, axis=1, out=steps))
    return _powers[0][:n], _powers[1][:n]


def running_hash(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """h of length n + 1; (h[j] - h[i]) * inverse power i identifies the bytes i..j-1."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * powers(len(data))[0], out=out[1:])
    return out


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, UTF-8 bytes, row offsets into them) for consecutive whole texts; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each row's start (one more than rows)."""
    n = len(data)
    inside = ~_BLANK[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, at)


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a block, and where each row's words begin (one more than rows)."""
    starts, ends, rows = word_bounds(data, at)
    h = running_hash(data, fold=True)
    return mix((h[ends] - h[starts]) * powers(len(data) + 1)[1][starts]), rows


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` consecutive words, by its first word (size - 1 fewer than words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * _ODD + hashes[k:k + n]
    return mix(out)
