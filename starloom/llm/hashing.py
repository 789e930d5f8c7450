"""Hashes of words, word shingles and byte windows, computed over whole batches with NumPy.

All hashes are 64-bit and depend on the bytes alone, so every process and
every run computes the same ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 2**64)
SHINGLE_WORDS = 5

#: Lower-cases A-Z and turns tab, line feed, vertical tab, form feed and carriage return into a space.
_PLAIN = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that nearby inputs get unrelated outputs."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, length: int) -> np.ndarray:
    """base ** 0 .. base ** (length - 1) modulo 2 ** 64; the table is kept and grown in powers of two."""
    return _powers(base, 1 << max(16, (length - 1).bit_length()))[:length]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`substring_hashes` gets the hash of any substring of the bytes in data."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, max(1, len(data)))[: len(data)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes starts[i]:ends[i]; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE_BASE, len(sums))[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and the number of words up to each text's start.

    The second array has one more item than there are texts. Words are runs of
    bytes other than ASCII white space.
    """
    joined = np.frombuffer((b" ".join(texts) + b" ").translate(_PLAIN), dtype=np.uint8)
    solid = joined != 32
    edges = np.flatnonzero(np.diff(solid, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return substring_hashes(prefix_sums(joined), starts, ends), np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `size` words.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    words, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        runs = (runs + words[i : i + len(runs)]) * np.uint64(BASE)
    runs = mix(runs)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= size:
            sets.append(np.unique(runs[first : last - size + 1]))
        else:
            short = np.array([last - first] if last > first else [], dtype=np.uint64)
            for word in words[first:last]:
                short = (short + word) * np.uint64(BASE)
            sets.append(mix(short))
    return sets
