"""Corpora as files of Huffman-coded token ids.

Documents are tokenised once. One code for the whole corpus is built from the
counts of all ids; then documents in ascending doc_id order are written as
independent blocks. A folder holds:

* `codebook`: a Parquet table of token id and code length, one row per id;
* `blocks`: Parquet files in doc_id order, one row per block with `part` and
  `block` (their order), `tokens_before` (ids of the part's earlier blocks),
  the documents' ids and numbers of tokens, the coded ids, and the bit offset
  of every 256th token. Arrays are little-endian.

Any block can be decoded alone with the codebook.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.huffman import MAX_BITS, Codebook, code_lengths
from starloom.llm.storage import stored

BLOCK_TOKENS = 1 << 18
#: Words whose ids a process remembers; about 200 MB.
WORDS_KEPT = 1_000_000
_OTHER_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space for str.split, not for the tokenizer
_BLOCKS = ("part int, block int, tokens_before long, n_tokens int, doc_ids binary, doc_tokens binary, "
           "payload binary, checkpoints binary")


class WordEncoder:
    """Encodes texts as integers of a NumPy kind, word by word with a tokenizer that never joins words over white space.

    Equal words are encoded once. Lower-casing first, which the tokenizer does
    anyway, makes more words equal; it is left out for the few texts where
    that would not commute with the tokenizer's Unicode normalisation.
    """

    def __init__(self, definition: str, kind: str = "<u4"):
        self.tokenizer, self.kind = Tokenizer.from_str(definition), kind
        self.known: dict[str, bytes] = {}
        self.letters: dict[str, str] = {}

    def _letter(self, letter: str) -> str:
        if letter not in self.letters:
            self.letters[letter] = "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return self.letters[letter]

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if word[-1:] in (".", ",") and word[:-1].isalpha() and word.islower():  # letters and punctuation are always split
                ids = self._word(word[:-1]) + self._word(word[-1])
            elif word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
                ids = np.array([t.id for t in self.tokenizer.model.tokenize("".join(map(self._letter, word)))],
                               dtype=self.kind).tobytes()
            else:
                ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype=self.kind).tobytes()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        if any(c in text for c in _OTHER_SEPARATORS):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.kind).tobytes()
        lower = text.lower()
        if text.isascii() or ("Σ" not in text and "İ" not in text and unicodedata.is_normalized("NFC", text)
                              and unicodedata.is_normalized("NFC", lower)):
            text = lower
        words = text.split()
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            return b"".join(map(self._word, words))


@lru_cache(maxsize=1)
def _encoder(definition: str, kind: str) -> WordEncoder:
    return WordEncoder(definition, kind)


def tokenise(docs: DataFrame, definition: str, end_id: int, kind: str) -> DataFrame:
    """doc_id and ids (as integers of a NumPy kind) of each text and the end id; a null text is empty."""
    end = np.array([end_id], dtype=kind).tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition, kind)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [encoder.encode(t or "") + end for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, "doc_id long, ids binary")


def _counts(kind: str) -> Callable:
    """Sums up how often a partition uses each id."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for first in range(0, len(batch), 500):
                ids = np.frombuffer(b"".join(batch["ids"][first : first + 500]), dtype=kind)
                seen = np.bincount(ids, minlength=len(total))
                seen[: len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "uses": total[used]})

    return count


def _blocks(codebook: Codebook, kind: str) -> Callable:
    """Turns documents in order into blocks of about BLOCK_TOKENS ids; a document is never split."""
    width = np.dtype(kind).itemsize

    def block(part: int, number: int, before: int, rows: list[tuple[int, bytes]]) -> dict:
        payload, checkpoints = codebook.encode(np.frombuffer(b"".join(ids for _, ids in rows), dtype=kind))
        lengths = np.array([len(ids) // width for _, ids in rows], dtype="<i8")
        # An absent doc_id is kept as the lowest integer.
        doc_ids = np.array([-(2**63) if pd.isna(d) else int(d) for d, _ in rows], dtype="<i8")
        return {"part": part, "block": number, "tokens_before": before, "n_tokens": int(lengths.sum()),
                "doc_ids": doc_ids.tobytes(), "doc_tokens": lengths.tobytes(), "payload": payload,
                "checkpoints": checkpoints.astype("<i8").tobytes()}

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        rows = (row for batch in batches for row in zip(batch["doc_id"].astype("Int64"), batch["ids"], strict=True))
        held: list[tuple[int, bytes]] = []
        size = 0
        for row in rows:
            held.append(row)
            size += len(row[1]) // width
            if size >= BLOCK_TOKENS:
                yield pd.DataFrame([block(part, number, before, held)])
                number, before, held, size = number + 1, before + size, [], 0
        if held:
            yield pd.DataFrame([block(part, number, before, held)])

    return write


def write(docs: DataFrame, folder: str, definition: str, end_id: int, max_bits: int = MAX_BITS) -> None:
    """Write the token ids of all texts to a new folder.

    docs needs doc_id and text; other columns are ignored. definition is the
    tokenizer's JSON text. Every document gets end_id at its end, an empty or
    null text only that. Rows with the same doc_id are written one after the
    other, those without one first.
    """
    ids = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    kind = "<u2" if ids <= 1 << 16 else "<u4"
    tokens = stored(tokenise(docs, definition, end_id, kind), "token-ids")
    counts = tokens.select("ids").mapInPandas(_counts(kind), "token long, uses long").groupBy("token").agg(F.sum("uses").alias("uses"))
    used = counts.orderBy("token").toPandas()  # one row per id of the vocabulary at most
    codebook = Codebook.from_lengths(used["token"].to_numpy(), code_lengths(used["uses"].to_numpy(), max_bits))
    spark = docs.sparkSession
    spark.createDataFrame(pd.DataFrame({"token": codebook.symbols, "bits": codebook.lengths}),
                          "token long, bits long").coalesce(1).write.parquet(f"{folder}/codebook")
    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInPandas(_blocks(codebook, kind), _BLOCKS)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def read(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """Documents of a folder: doc_id, start (ids of all documents before it), n_tokens and their ids.

    With digest the ids are replaced by ids_crc32, the CRC-32 of the ids as
    little-endian unsigned 32-bit integers.
    """
    code = spark.read.parquet(f"{folder}/codebook").toPandas()
    codebook = Codebook.from_lengths(code["token"].to_numpy(), code["bits"].to_numpy())

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = codebook.decode(row.payload, np.frombuffer(row.checkpoints, "<i8"), row.n_tokens).astype("<u4")
                lengths, doc_ids = np.frombuffer(row.doc_tokens, "<i8"), np.frombuffer(row.doc_ids, "<i8")
                ends = np.cumsum(lengths)
                texts = [ids[e - n : e] for e, n in zip(ends, lengths, strict=True)]
                yield pd.DataFrame({
                    "doc_id": pd.Series(doc_ids, dtype="Int64").mask(doc_ids == -(2**63)),
                    "start": row.part_start + row.tokens_before + ends - lengths, "n_tokens": lengths,
                    **({"ids_crc32": [zlib.crc32(t) for t in texts]} if digest else {"ids": texts})})

    blocks = spark.read.parquet(f"{folder}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    return blocks.join(F.broadcast(parts), "part").mapInPandas(
        decode, "doc_id long, start long, n_tokens long, " + ("ids_crc32 long" if digest else "ids array<long>"))


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """JSON text of a tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
