"""Word shingles of whole texts as 64-bit hashes, for comparing texts by the phrases they share."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """The text's words with A-Z in lower case; words end at ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text of fewer words counts as one run; a text without words has none.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    runs = max(1, len(hashes) - size + 1)
    out = np.full(runs, np.uint64(min(size, len(hashes))))
    for i in range(min(size, len(hashes))):
        out = out * MIX + hashes[i:i + runs]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common members of two sorted distinct arrays."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection holds at least ``percent`` of their union; never true of an empty set."""
    both = shared(a, b)
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
