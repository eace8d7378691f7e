"""Hashes of word shingles, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: A random 64-bit value for each byte, the same for A-Z and a-z.
_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_VALUES[65:91] = _VALUES[97:123]

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in order, and each text's number of words.

    Words are separated by white space; A-Z count as lower case.  NULL has no words.
    """
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A word's bytes times rising powers of the base, as a difference of running sums.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BACK, len(data))[starts])
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return hashes, np.diff(np.searchsorted(starts, text_ends, side="right"), prepend=0)


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending and one text after another, and their numbers.

    A shingle is ``size`` consecutive words; a text of fewer words is one shingle, without words none.
    """
    hashes, counts = word_hashes(texts)
    sets = []
    begin = 0
    for n in counts.tolist():
        words = hashes[begin : begin + n]
        begin += n
        k = min(size, n)
        if not k:
            sets.append(words)
            continue
        found = words[: n - k + 1].copy()
        for j in range(1, k):
            found = found * np.uint64(_BASE) + words[j : n - k + 1 + j]
        sets.append(np.unique(mix(found + np.uint64(k))))
    return np.concatenate(sets) if sets else hashes, np.fromiter(map(len, sets), np.int64, len(sets))
