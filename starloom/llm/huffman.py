"""Canonical Huffman codes of limited length, with vectorised encoding and decoding.

Token ids are coded with most significant bits first. A block carries the bit
offset of every CHECKPOINT-th token, so all stretches between two of them are
decoded side by side, one table lookup per token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BITS = 16
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of the shortest prefix code without codes over max_bits, by package-merge.

    counts are positive. The limit is raised if so many symbols do not fit it.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    max_bits = max(max_bits, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, from_leaf = leaves, [np.ones(n, dtype=bool)]
    for _ in range(max_bits - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        merged = np.argsort(both, kind="stable")
        level = both[merged]
        from_leaf.append(merged < n)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_leaf in reversed(from_leaf):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Symbols in canonical order (by code length, then by id) and their code lengths."""

    symbols: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def from_lengths(symbols: np.ndarray, lengths: np.ndarray) -> Codebook:
        order = np.lexsort([symbols, lengths])
        return Codebook(symbols[order].astype(np.int64), lengths[order].astype(np.int64))

    @property
    def bits(self) -> int:
        return int(self.lengths.max(initial=1))

    def codes(self) -> np.ndarray:
        """Each code is the number of longest codes that come before it, cut to its length."""
        room = np.int64(1) << (self.bits - self.lengths)
        return (np.cumsum(room) - room) >> (self.bits - self.lengths)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Coded ids, and the bit offset of every CHECKPOINT-th one."""
        place = np.zeros(int(self.symbols.max(initial=0)) + 1, dtype=np.int64)
        place[self.symbols] = np.arange(len(self.symbols))
        lengths, codes = self.lengths[place[ids]], self.codes()[place[ids]]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        width = (self.bits + 14) // 8  # bytes that one code may touch
        aligned = codes << (8 * width - (starts & 7) - lengths)
        size = (int(ends[-1]) + 7) // 8 if len(ids) else 0
        out = np.zeros(size + width, dtype=np.int64)
        for i in range(width):
            # Codes never share a bit, so adding them is the same as joining them.
            part = (aligned >> (8 * (width - 1 - i))) & 255
            out[i:] += np.bincount(starts >> 3, weights=part, minlength=size + width - i)[: size + width - i].astype(np.int64)
        return out[:size].astype(np.uint8).tobytes(), starts[::CHECKPOINT]

    def decode(self, payload: bytes, checkpoints: np.ndarray, n_tokens: int) -> np.ndarray:
        """The n_tokens ids of a block."""
        bits, width = self.bits, (self.bits + 14) // 8
        room = np.int64(1) << (bits - self.lengths)
        table = np.zeros(1 << bits, dtype=np.int64)  # id and code length for every run of `bits` bits
        table[: room.sum()] = np.repeat(self.symbols << 8 | self.lengths, room)
        data = np.frombuffer(payload + bytes(width), dtype=np.uint8).astype(np.int64)
        windows = np.zeros(len(data) - width + 1, dtype=np.int64)
        for i in range(width):
            windows = windows << 8 | data[i : i + len(windows)]
        at, last = checkpoints.astype(np.int64), 8 * len(payload)
        out = np.empty((CHECKPOINT, len(at)), dtype=np.int64)
        for step in out:
            at = np.minimum(at, last)  # the last stretch may be shorter than the others
            entry = table[(windows[at >> 3] >> (8 * width - bits - (at & 7))) & ((1 << bits) - 1)]
            step[:] = entry >> 8
            at = at + (entry & 255)
        return out.T.ravel()[:n_tokens]
