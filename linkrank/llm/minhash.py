"""Circulant MinHash signatures: two permutations in place of one per coordinate."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from linkrank.llm.words import mixed

#: Shingle hashes are folded into this many positions before they are permuted.
POSITIONS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=2)
def _permutations(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and every run of `length` neighbours of the second, wrapped round."""
    random = np.random.Generator(np.random.PCG64(20_011))
    first = random.permutation(POSITIONS).astype(np.int32)
    second = random.permutation(POSITIONS).astype(np.int32)
    wrapped = np.concatenate([second, second[:length]])
    return first, np.lib.stride_tricks.sliding_window_view(wrapped, length)


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Coordinate k is the least value of the second permutation, shifted by k, over the set.

    The first permutation scatters the set; neighbouring entries of the second
    then serve as its shifted copies.
    """
    first, shifted = _permutations(length)
    at = first[(shingles & np.uint64(POSITIONS - 1)).astype(np.int64)]
    least = np.full(length, POSITIONS, np.int32)
    for i in range(0, len(at), 1024):
        np.minimum(least, shifted[at[i : i + 1024]].min(axis=0), out=least)
    return least


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive coordinates; different bands never share keys by design."""
    rows = coordinates.reshape(bands, -1).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _STEP
    for column in rows.T:
        keys = mixed(keys * _STEP + column)
    return keys.view(np.int64)
