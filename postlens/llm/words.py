"""Words and word shingles of whole texts, hashed batch by batch with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased first. Word hashes do not depend
on the process, so tasks on different machines agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def words(text: str | None) -> list[bytes]:
    return text.encode().lower().split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pd.Series, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has one shingle, its whole word
    sequence; a text without words, or a null, has none.
    """
    split = [words(t) for t in texts]
    lengths = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    flat = np.empty(int(lengths.sum()), dtype=object)
    flat[:] = [w for ws in split for w in ws]
    if not len(flat):
        return [np.empty(0, dtype=np.uint64) for _ in split]
    hashes = pd.util.hash_array(flat, categorize=False)
    rolled = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for i in range(width):
        rolled = mix(rolled * _MULTIPLIER + hashes[i : i + len(rolled)])
    ends = np.cumsum(lengths)
    out = []
    for end, n in zip(ends.tolist(), lengths.tolist(), strict=True):
        if n >= width:
            out.append(np.unique(rolled[end - n : end - width + 1]))
        elif n:
            whole = np.full(1, n, dtype=np.uint64)
            for h in hashes[end - n : end]:
                whole = mix(whole * _MULTIPLIER + h)
            out.append(whole)
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out


def chunks(lengths: np.ndarray, most: int = 4_000_000):
    """Row ranges of a batch with about ``most`` characters each; a longer row is a range of its own."""
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield start, end
        start = end
