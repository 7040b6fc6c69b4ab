"""Hashed character n-grams of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)
#: Characters handled at once, so that a very long text needs no more memory than a long one.
_PIECE = 1 << 18


def ngram_cells(text: str, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Cells (``bits`` wide) of all n-grams of the given sizes, in pieces."""
    for start in range(0, len(text), _PIECE):
        piece = text[start : start + _PIECE + max(sizes) - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        for n in sizes:
            count = min(len(codes) - n + 1, _PIECE)
            if count > 0:
                total = codes[:count] * _MULTIPLIERS[0]
                for k in range(1, n):
                    total += codes[k : count + k] * _MULTIPLIERS[k]
                total *= np.uint64(2 * n + 1)
                yield ((total ^ (total >> np.uint64(29))) * _MULTIPLIERS[5] >> np.uint64(64 - bits)).astype(np.int64)
