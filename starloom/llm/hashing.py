"""Vectorised hashing of words and shingles, equal on every machine."""

from __future__ import annotations

import numpy as np

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (one to one)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


#: A random value per byte; the same with A-Z as a-z; and which bytes are white space.
EXACT = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_CODES = EXACT.copy()
_CODES[65:91] = _CODES[97:123]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def run_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """One hash per run of bytes (none of them empty), ignoring the case of A-Z unless ``codes`` is ``EXACT``."""
    if not len(starts):
        return np.empty(0, dtype=_U)
    offsets = np.cumsum(lengths) - lengths
    inner = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    letters = codes[data[inner + np.repeat(starts, lengths)]]
    powers = np.full(lengths.max(), 0xD6E8FEB86659FD93, dtype=_U)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mix(np.add.reduceat(letters * powers[inner], offsets) + lengths.astype(_U))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order, ignoring the case of A-Z.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    return run_hashes(data, edges[::2], edges[1::2] - edges[::2])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words, in order; one for a shorter text with words, none without."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1]
    for k in range(1, size):
        out = mix(out * _U(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k])
    return mix(out + _U(size))
