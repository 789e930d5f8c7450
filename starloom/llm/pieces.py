"""Sampled subword segmentations of texts, and their exact decoding.

A text's pieces form a lattice: an edge for every vocabulary piece that fits at
a position. Forward filtering sums up the weight of all ways to reach each
position; backward sampling then draws one segmentation, piece by piece from
the end, with exactly its share of the total weight. The draws depend on the
row's key alone, so any run on any cluster gives the same pieces.

No piece goes over a line break or from a word into the following space, so
the lattice falls apart into one for each word. Lattices of equal words are
built once for a batch, and all words of a batch are sampled side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import BASE, mix, powers

#: A piece's weight is its share under Zipf's law for its merge rank, to this power; 0 makes all segmentations alike.
SHARPNESS = 1.0
_CHARS_AT_ONCE = 3 << 18
_WORDS = re.compile(r"\n| +[^ \n]*|[^ \n]+")
_CHARS = 1 << 21


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary as bytes by id, and a trie of the pieces as sorted transitions."""

    spelled: list[bytes]
    byte_ids: np.ndarray
    first_steps: np.ndarray
    steps: np.ndarray
    targets: np.ndarray
    piece_of: np.ndarray
    weight_of: np.ndarray

    @staticmethod
    def load(model: bytes, sharpness: float = SHARPNESS) -> PieceModel:
        """Read the bytes of a SentencePiece model with byte fallback."""
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = vocabulary.get_piece_size()
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i) for i in range(n)]
        in_bytes = [i for i in range(n) if vocabulary.is_byte(i)]
        if len(in_bytes) != 256:
            raise ValueError("the model has no byte fallback, so some texts could not be restored")
        names = [vocabulary.id_to_piece(i) for i in range(n)]
        spelled = [b"" if special[i] else names[i].replace("▁", " ").encode() for i in range(n)]
        for i in in_bytes:
            spelled[i] = bytes([int(names[i][3:5], 16)])
        byte_ids = np.zeros(256, dtype=np.int64)
        byte_ids[[spelled[i][0] for i in in_bytes]] = in_bytes

        whole = [i for i in range(n) if not special[i] and not vocabulary.is_byte(i)]
        ranks = np.empty(n)
        ranks[sorted(whole, key=lambda i: -vocabulary.get_score(i))] = np.arange(len(whole))
        trie: dict[int, int] = {}
        ends: dict[int, int] = {}
        for i in whole:
            state = 0
            for letter in spelled[i].decode():
                state = trie.setdefault(state * _CHARS + ord(letter), len(trie) + 1)
            ends[state] = i
        steps = np.array(sorted(trie), dtype=np.int64)
        piece_of = np.full(len(trie) + 1, -1, dtype=np.int64)
        piece_of[list(ends)] = list(ends.values())
        targets = np.array([trie[s] for s in steps.tolist()], dtype=np.int64)
        first_steps = np.zeros(0x110000, dtype=np.int64)
        first_steps[steps[steps < _CHARS]] = targets[steps < _CHARS]
        return PieceModel(spelled, byte_ids, first_steps, steps, targets, piece_of,
                          -sharpness * np.log((np.where(piece_of >= 0, ranks[piece_of], 0) + 1) * np.log(n)))

    def _edges(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends, pieces and log weights of all edges, by end; left: characters up to the word's end.

        A character that is no piece gets an edge of its own with the piece
        number len(spelled) + its code point, which stands for its bytes.
        """
        found = []
        at = np.arange(len(chars))
        state = at
        alone = np.ones(len(chars), dtype=bool)
        length = 0
        while len(at):
            if length:
                step = state * _CHARS + chars[at + length]
                place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                fits = self.steps[place] == step
                at, state = at[fits], self.targets[place[fits]]
            else:
                state = self.first_steps[chars]
                at, state = at[state > 0], state[state > 0]
            length += 1
            whole = self.piece_of[state] >= 0
            if length == 1:
                alone[at[whole]] = False
            found.append((at[whole], at[whole] + length, self.piece_of[state[whole]], self.weight_of[state[whole]]))
            more = left[at] > length
            at, state = at[more], state[more]
        at = np.flatnonzero(alone)
        found.append((at, at + 1, len(self.spelled) + chars[at], np.full(len(at), self.weight_of.min())))
        starts, ends, pieces, weights = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(ends, kind="stable")
        return starts[order], ends[order], pieces[order], weights[order]

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Ids of one sampled segmentation per text, drawn from its key."""
        words = [_WORDS.findall(" " + t) if t else [] for t in texts]
        numbers: dict[str, int] = {}
        word_of = np.array([numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(words)], dtype=np.int64)
        if not len(word_of):
            return [np.zeros(0, dtype=np.int64) for _ in texts]
        chars = np.frombuffer("".join(numbers).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        lengths = np.array([len(w) for w in numbers])
        word_ends = np.cumsum(lengths)
        word_starts = word_ends - lengths
        starts, ends, pieces, weights = self._edges(chars, np.repeat(word_ends, lengths) - np.arange(len(chars)))

        # Forward filtering, one position of all words at a time. total[e] is the log weight of all
        # ways from the start of the word to its character e - 1.
        total = np.zeros(len(chars) + 1)
        first = np.repeat(word_starts, lengths)
        place = ends - first[ends - 1]
        by_place = np.argsort(place, kind="stable")
        reached = np.empty(len(ends))
        for edges in np.split(by_place, np.flatnonzero(np.diff(place[by_place])) + 1):
            sums = weights[edges] + np.where(starts[edges] == first[ends[edges] - 1], 0.0, total[starts[edges]])
            reached[edges] = sums
            nodes = np.flatnonzero(np.diff(ends[edges], prepend=-1))
            top = np.maximum.reduceat(sums, nodes)
            group = np.repeat(np.arange(len(nodes)), np.diff(np.append(nodes, len(edges))))
            total[ends[edges[nodes]]] = top + np.log(np.add.reduceat(np.exp(sums - top[group]), nodes))
        share = np.cumsum(np.exp(reached - total[ends]))
        nodes = np.flatnonzero(np.diff(ends, prepend=-1))
        group = np.repeat(np.arange(len(nodes)), np.diff(np.append(nodes, len(ends))))
        share -= np.concatenate([[0.0], share[nodes[1:] - 1]])[group]
        last = np.append(nodes[1:], len(ends)) - 1
        share[last] = 1.0
        share = ends + np.minimum(share, 1.0)  # the edges into e share the range from e to e + 1

        # Backward sampling, one piece of all words at a time.
        counts = np.array([len(w) for w in words])
        numbered = np.arange(len(word_of)) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = mix(np.repeat(keys.astype(np.uint64), counts) + mix(numbered.astype(np.uint64) + np.uint64(1)))
        active, at = np.arange(len(word_of)), word_ends[word_of]
        begin = word_starts[word_of]
        draws = powers(BASE, int(lengths.max()) + 1)
        drawn = []
        while len(active):
            chance = (seeds[active] * draws[at - begin[active]] >> np.uint64(34)) / float(1 << 30)
            edge = np.searchsorted(share, at + chance, side="right")
            drawn.append((active, pieces[edge]))
            at = starts[edge]
            more = at > begin[active]
            active, at = active[more], at[more]
        used = np.zeros(len(word_of), dtype=np.int64)
        for active, _ in drawn:
            used[active] += 1
        after = np.cumsum(used)
        ids = np.empty(after[-1], dtype=np.int64)
        for back, (active, piece) in enumerate(drawn, start=1):
            ids[after[active] - back] = piece
        bounds = np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(counts)])]
        return [self._in_bytes(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _in_bytes(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters without a piece by their bytes."""
        rare = np.flatnonzero(ids >= len(self.spelled))
        if not len(rare):
            return ids
        parts, at = [], 0
        for i in rare:
            parts += [ids[at:i], self.byte_ids[list(chr(ids[i] - len(self.spelled)).encode())]]
            at = i + 1
        return np.concatenate([*parts, ids[at:]])

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode()[1:]


def encode(docs: DataFrame, model: bytes, seed: int = 0, sharpness: float = SHARPNESS) -> DataFrame:
    """Sampled pieces of every whole text.

    docs needs doc_id and text; other columns are ignored. model is the content
    of a SentencePiece model file. Rows with the same doc_id draw the same
    pieces for the same text; a null doc_id draws like 0. A null or empty text
    has no pieces. Returns one row per row of docs: doc_id, pieces, n_pieces,
    and restored, whether decoding the pieces gave the text again.
    """
    loaded = PieceModel.load(model, sharpness)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            keys = frame["key"].to_numpy().astype(np.int64).view(np.uint64)
            size = np.cumsum([len(t) for t in texts]) // _CHARS_AT_ONCE
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size)) + 1):
                chosen = [texts[i] for i in rows]
                ids = loaded.sample(chosen, keys[rows])
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[rows].to_numpy(), "pieces": [x.astype(np.int32) for x in ids],
                    "n_pieces": [len(x) for x in ids],
                    "restored": [loaded.decode(x) == t for x, t in zip(ids, chosen, strict=True)]})

    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.lit(seed))
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", key.alias("key")).mapInPandas(
        batches, "doc_id string, pieces array<int>, n_pieces long, restored boolean").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def model_file(name: str, folder: str | None = None) -> bytes:
    """Content of a model file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
