"""Finds fixed phrases: words that follow each other more often than their parts let expect.

Counting goes over blocks of text in two rounds. In the first, every block
gives away short keys of its phrases, dealt by range; whoever holds a range
merges the sorted keys of all blocks and tells each block which of its own
phrases may be frequent. In the second, blocks count just those by their full
words, and whoever holds a range adds up the counts of all blocks. No block
needs more than its own text and answers, a task gets few blocks or ranges at
a time, and nothing grows in one place as the corpus does.

The counts of frequent phrases are then merged with themselves in two orders:
by their first words, for what stands left of a cut and for longer phrases to
the right, and by their last words, for the other side.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import map_runs
from starloom.llm.hashing import BASE, mix, prefix_sums, substring_hashes
from starloom.llm.storage import stored

LONGEST = 4
LEAST = 30
TOP = 2000
SCALE = 2_000_000
COVERED_PERCENT = 80
BLOCK_BYTES = 4 << 20
#: Text per range of keys; a range then has about half as many keys, whatever the size of the corpus.
RANGE_BYTES = 8 << 20
#: Text that a task gets at most, on average: Spark may hand all rows of a task to Python at once.
TASK_BYTES = 16 << 20
_TOP_ROWS = 200_000

#: Lower-cases A-Z, turns a tab into a space and what ends a piece into a line feed.
_PLAIN = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a plain text, and whether the next word follows in the same piece."""
    data = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff((data != 32) & (data != 10), prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    follows = np.zeros(len(starts), dtype=bool)
    follows[:-1] = (starts[1:] == ends[:-1] + 1) & (data[ends[:-1]] == 32)
    return starts, ends, follows


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Plain texts of the same language joined to blocks, with single spaces between words."""
    first, number = TaskContext.get().partitionId() << 32, 0
    held: dict[str, list[bytes]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)

    def block(lang: str) -> pd.DataFrame:
        text = re.sub(rb"  +", b" ", b"\n".join(held.pop(lang)))
        size.pop(lang)
        return pd.DataFrame({"block": [first + number], "lang": [lang], "n_words": [len(_words(text)[0])],
                             "n_bytes": [len(text)], "text": [text]})

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"], strict=True):
            held[lang].append(text.encode().translate(_PLAIN))
            size[lang] += len(held[lang][-1])
            if size[lang] >= BLOCK_BYTES:
                yield block(lang)
                number += 1
    for lang in list(held):
        yield block(lang)
        number += 1


def _phrases(text: bytes, lang: str, longest: int, key_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length in words: starts, ends and keys of all phrases of a plain text."""
    starts, ends, follows = _words(text)
    words = substring_hashes(prefix_sums(np.frombuffer(text, dtype=np.uint8)), starts, ends)
    name = np.frombuffer(lang.encode(), dtype=np.uint8)
    keys = np.full(len(words), substring_hashes(prefix_sums(name), np.array([0]), np.array([len(name)]))[0])
    whole = np.ones(len(words), dtype=bool)
    for size in range(1, longest + 1):
        n = max(0, len(words) - size + 1)
        if size > 1:
            whole = whole[:n] & follows[size - 2 : size - 2 + n]
        keys = (keys[:n] + words[size - 1 :]) * np.uint64(BASE)
        at = np.flatnonzero(whole)
        yield starts[at], ends[at + size - 1], mix(keys[at]) >> np.uint64(64 - key_bits)


def _key_streams(longest: int, least: int, key_bits: int):
    """Sorted keys of each block with their numbers up to `least`, one row per range of keys."""
    kind = np.min_scalar_type(least)

    def streams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                keys, uses = np.unique(np.concatenate([k for _, _, k in _phrases(row.text, row.lang, longest, key_bits)]),
                                       return_counts=True)
                ranges, low = (keys >> np.uint64(32)).astype(np.int64), keys.astype("<u4")
                uses = np.minimum(uses, least).astype(kind)
                bounds = [0, *(np.flatnonzero(np.diff(ranges)) + 1), len(keys)] if len(keys) else [0]
                yield pd.DataFrame(
                    [(ranges[a], row.block, low[a:b].tobytes(), uses[a:b].tobytes())
                     for a, b in zip(bounds[:-1], bounds[1:], strict=True)], columns=["range", "block", "keys", "uses"])

    return streams


def _frequent_keys(least: int):
    """Of one range: the keys of each block that all blocks together use often enough."""
    kind = np.min_scalar_type(least)

    def merge(rows: dict[str, np.ndarray]) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), dtype="<u4")
        distinct, which = np.unique(keys, return_inverse=True)
        uses = np.bincount(which, weights=np.frombuffer(b"".join(rows["uses"]), dtype=kind), minlength=len(distinct))
        frequent = (uses >= least)[which]
        ends = np.cumsum([len(k) // 4 for k in rows["keys"]])
        answers = [keys[a:b][frequent[a:b]].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return pd.DataFrame({"block": rows["block"], "range": rows["range"], "keys": answers}).loc[lambda f: f["keys"] != b""]

    return merge


def _count(longest: int, key_bits: int):
    """Counts of the phrases of each block whose keys are among its answers, one row per range of keys."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                wanted = np.sort(np.concatenate([np.frombuffer(a["keys"], "<u4") + (np.uint64(a["range"]) << np.uint64(32))
                                                 for a in row.answers]))
                found = []
                for starts, ends, keys in _phrases(row.text, row.lang, longest, key_bits):
                    at = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
                    found.append((starts[at], ends[at], (keys[at] >> np.uint64(32)).astype(np.int64)))
                starts, ends, ranges = map(np.concatenate, zip(*found, strict=True))
                order = np.argsort(ranges, kind="stable")
                starts, ends, ranges = starts[order], ends[order], ranges[order]
                bounds = [0, *(np.flatnonzero(np.diff(ranges)) + 1), len(ranges)]
                rows = []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    uses = Counter(map(row.text.__getitem__, map(slice, starts[a:b].tolist(), ends[a:b].tolist())))
                    rows.append((ranges[a], row.lang, b"\n".join(uses), np.array(list(uses.values()), dtype="<i8").tobytes()))
                yield pd.DataFrame(rows, columns=["range", "lang", "phrases", "uses"])

    return count


def _add_up(least: int):
    """Of one range: the phrases that all blocks of a language together use often enough."""

    def add(rows: dict[str, np.ndarray]) -> pd.DataFrame:
        totals: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        for lang, phrases, uses in zip(rows["lang"], rows["phrases"], rows["uses"], strict=True):
            total = totals[lang]
            for phrase, n in zip(phrases.split(b"\n"), np.frombuffer(uses, dtype="<i8").tolist(), strict=True):
                total[phrase] += n
        return pd.DataFrame([(lang, phrase.count(b" ") + 1, phrase.decode(), n) for lang, total in totals.items()
                             for phrase, n in total.items() if n >= least], columns=["lang", "size", "phrase", "n"])

    return add


def _text_blocks(docs: DataFrame) -> DataFrame:
    texts = docs.filter("text IS NOT NULL").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return stored(texts.mapInPandas(_blocks, "block long, lang string, n_words long, n_bytes long, text binary"), "text-blocks")


def _frequent_phrases(blocks: DataFrame, longest: int, least: int) -> DataFrame:
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    key_bits = 32 + max(1, (total // RANGE_BYTES).bit_length())
    tasks = 1 + total // TASK_BYTES
    texts = blocks.select("block", "lang", "text").repartition(tasks, "block")
    streams = texts.mapInPandas(_key_streams(longest, least, key_bits), "range long, block long, keys binary, uses binary")
    answers = map_runs(streams, "range", _frequent_keys(least), "block long, range long, keys binary", tasks)
    answers = answers.repartition(tasks, "block").groupBy("block").agg(F.collect_list(F.struct("range", "keys")).alias("answers"))
    counts = texts.join(answers.hint("merge"), "block").select("lang", "text", "answers").mapInPandas(
        _count(longest, key_bits), "range long, lang string, phrases binary, uses binary")
    return map_runs(counts, "range", _add_up(least), "lang string, size int, phrase string, n long", tasks)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Exact counts of all phrases of up to `longest` words that a language uses at least `least` times.

    Returns lang, size (in words), phrase and n. See :func:`collocations` for
    what counts as a word and for unusual rows.
    """
    return _frequent_phrases(_text_blocks(docs), longest, least)


def _part(first: object, length: object):
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The `top` phrases of two to `longest` words of each language that hold together best.

    docs needs lang and text; other columns are ignored. A-Z counts as lower
    case. Texts are split at . , ; : ! ? and line ends into pieces, and those at
    spaces and tabs into words; a phrase lies within a piece. Rows without a
    language form one of their own, `und`; null and empty texts add nothing,
    repeated rows count each time, and an empty table has no phrases. A text
    must fit a task's memory.

    A phrase with a uses, cut into parts with l and r uses, scores
    floor(SCALE * a / (l + r)) at its weakest cut, ties to the first. Phrases
    that one longer phrase covers in COVERED_PERCENT of their uses are left out.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    blocks = _text_blocks(docs)
    counts = stored(_frequent_phrases(blocks, longest, least), "phrase-counts").withColumn("words", F.split("phrase", " "))
    longer = counts.filter("size > 2")
    candidates = counts.filter("size > 1").withColumnRenamed("n", "a")

    # Any longer phrase around another contains one that is longer by a single word and used at least as often.
    around = (longer.select("lang", _part(F.lit(1), F.col("size") - 1).alias("phrase"), "n")
              .unionByName(longer.select("lang", _part(F.lit(2), F.col("size") - 1).alias("phrase"), "n"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    free = (candidates.hint("merge").join(around, ["lang", "phrase"], "left")
            .filter(F.col("around").isNull() | (100 * F.col("around") < COVERED_PERCENT * F.col("a"))))

    cuts = free.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("first"),
        _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    scored = (cuts.hint("merge").join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .hint("merge").join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCALE} DIV (l + r)")))
    weakest = stored(scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
                     .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"), "scored-phrases")

    order = F.desc("score"), F.desc("a"), "phrase"
    share = F.pmod(F.xxhash64("phrase"), F.lit(1 + weakest.count() // _TOP_ROWS))
    best = (weakest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
            .filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top))
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
