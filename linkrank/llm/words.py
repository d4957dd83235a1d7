"""Words and word windows of whole texts, as 64-bit hashes.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D, so
a no-break space does not separate words.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_list(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text in order; `lower` folds the letters A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """One hash per window of `size` words, in order; a shorter text is a single window."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i : i + count]
    return mixed(total)
