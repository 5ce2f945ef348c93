"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S1, _S2 = np.uint64(32), np.uint64(29)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole word."""
    h = (h ^ (h >> _S1)) * _M1
    h = (h ^ (h >> _S2)) * _M2
    return h ^ (h >> _S1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word shingles.

    Words are runs of characters other than the six ASCII white-space ones, with
    A-Z lower-cased. A text of fewer words is one shingle; no words, no shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    out = mixed(hashed[:count])
    for i in range(1, width):
        out = mixed(out + hashed[i:i + count])
    return np.unique(out)
