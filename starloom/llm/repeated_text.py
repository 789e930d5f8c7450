"""Removal of passages that occur again, found by suffix order.

Every window of `length` bytes is judged: does the same string start anywhere
else? Windows are dealt out by an anchor, the piece of ANCHOR_BYTES with the
smallest hash inside them, so equal windows always meet. Neighbouring windows
with the same anchor travel together as one stretch, and equal stretches as one.

Stretches that share an anchor without being equal are put into suffix order:
the suffixes from all their windows are sorted, and a window has an earlier
match if the one before it in that order is equal, a later one if the next is.
Anchors with very many different stretches are first split by longer common
pieces, until few enough remain together for one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import bloom
from starloom.llm.batches import runs
from starloom.llm.hashing import prefix_sums, substring_hashes
from starloom.llm.storage import stored

LENGTH = 200
ANCHOR_BYTES = 64
#: More different stretches than this under one anchor are split further.
STRETCHES_TOGETHER = 1000
_BYTES_AT_ONCE = 1 << 20
_WINDOWS_AT_ONCE = 50_000
_PLACE = (1 << 24) - 1
_STRETCH = "core long, content long, doc_id long, key long, start long, windows int, ahead int"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows in joined texts that end at `ends`.

    Start, number of windows, distance from the start to the anchor, and hashes of the anchor and of the content.
    """
    buffer = np.frombuffer(data, dtype=np.uint8)
    places = np.arange(len(buffer) - ANCHOR_BYTES + 1)
    if len(buffer) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    sums = prefix_sums(buffer)
    hashes = substring_hashes(sums, places, places + ANCHOR_BYTES)
    marked = hashes & np.uint64(~_PLACE & (2**64 - 1)) | places.astype(np.uint64)  # equal hashes: the leftmost counts
    anchors = (_least(marked, length - ANCHOR_BYTES + 1) & np.uint64(_PLACE)).astype(np.int64)
    inside = np.ones(len(anchors) + 1, dtype=bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1) : end] = False
    inside[-1] = False
    new = np.ones(len(anchors) + 1, dtype=bool)
    new[1:-1] = anchors[1:] != anchors[:-1]
    new[1:] |= inside[1:] != inside[:-1]
    bounds = np.flatnonzero(new)
    starts, windows = bounds[:-1], np.diff(bounds)
    starts, windows = starts[inside[starts]], windows[inside[starts]]
    return starts, windows, anchors[starts] - starts, hashes[anchors[starts]], substring_hashes(sums, starts, starts + windows + length - 1)


def _find_stretches(length: int):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pieces = [(i, at, text[at : at + _BYTES_AT_ONCE + length - 1]) for i, text in enumerate(
                (t or "").encode() for t in frame["text"]) for at in range(0, max(1, len(text) - length + 1), _BYTES_AT_ONCE)]
            group = np.cumsum([len(p[2]) for p in pieces]) // _BYTES_AT_ONCE
            for part in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(group)) + 1):
                rows, offsets, texts = zip(*(pieces[i] for i in part), strict=True)
                ends = np.cumsum([len(t) for t in texts])
                starts, windows, ahead, core, content = stretches(b"".join(texts), ends, length)
                text = np.searchsorted(ends, starts, side="right")
                row = np.array(rows)[text]
                yield pd.DataFrame({
                    "core": core.view(np.int64), "content": content.view(np.int64),
                    "doc_id": frame["doc_id"].to_numpy()[row], "key": frame["key"].to_numpy()[row],
                    "start": starts - np.concatenate([[0], ends[:-1]])[text] + np.array(offsets)[text],
                    "windows": windows, "ahead": ahead})

    return find


def _repeated_windows(length: int, keep_first: bool):
    """Judge the windows of stretches sorted by core; equal windows have equal cores, so whole cores may be mixed."""

    def judge(group: list[dict[str, np.ndarray]]) -> pd.DataFrame:
        rows = {c: np.concatenate([g[c] for g in group]) for c in group[0]}
        order = np.lexsort([rows["start"], rows["key"], pd.Series(rows["doc_id"]).fillna(-(2**63)).to_numpy()])
        rows = {c: v[order] for c, v in rows.items()}
        sizes, windows = np.array([len(b) for b in rows["bytes"]]), rows["windows"].astype(np.int64)
        row = np.repeat(np.arange(len(sizes)), windows)
        within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        buffer = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
        suffixes = np.lib.stride_tricks.sliding_window_view(buffer, length)[(np.cumsum(sizes) - sizes)[row] + within]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{length}").ravel()
        order = np.argsort(suffixes, kind="stable")  # equal suffixes stay in order of position
        equal = suffixes[order[1:]] == suffixes[order[:-1]]
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order[1:]] = equal
        if not keep_first:
            repeated[order[:-1]] |= equal
        repeated &= ~rows["settled"].astype(bool)[row]
        # A run of repeated windows also ends where its stretch does.
        follows = repeated[1:] & repeated[:-1] & (row[1:] == row[:-1])
        first = np.flatnonzero(repeated & ~np.concatenate([[False], follows]))
        last = np.flatnonzero(repeated & ~np.concatenate([follows, [False]]))
        start = rows["start"][row[first]] + within[first]
        return pd.DataFrame({"key": rows["key"][row[first]], "start": start, "end": start + (last - first) + length})

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for run in runs(frames, "core"):
            held.append(run)
            size += int(run["windows"].sum())
            if size >= _WINDOWS_AT_ONCE:
                yield judge(held)
                held, size = [], 0
        if held:
            yield judge(held)

    return find


def _halves(length: int):
    """Split stretches in two by the distance from a window to the anchor, which is the same for equal windows.

    The new core is what all windows between these distances have in common.
    """

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples():
                middle = (row.low + row.high) // 2
                far = min(max(row.ahead - middle + 1, 0), row.windows)  # windows at least `middle` before the anchor
                for first, last, low, high in ((0, far, middle, row.high), (far, row.windows, row.low, middle)):
                    if last > first:
                        part, ahead = row.bytes[first : last + length - 1], row.ahead - first
                        core, content = (int.from_bytes(hashlib.blake2b(b, digest_size=8).digest(), "little", signed=True)
                                         for b in (part[ahead - low : ahead - high + 1 + length], part))
                        out.append((core, content, row.doc_id, row.key, row.start + first, last - first, ahead,
                                    low, high, row.settled, part))
            yield pd.DataFrame(out, columns=["core", "content", "doc_id", "key", "start", "windows", "ahead",
                                             "low", "high", "settled", "bytes"])

    return split


def _kinds(rows: DataFrame, *carried: str) -> DataFrame:
    """Different contents per core, each with its number of occurrences and its first one."""
    return rows.groupBy("core", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "key", "start", "windows", "ahead", *carried)).alias("first"))


def _whole(rows: DataFrame, kinds: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of stretches whose whole content occurs again."""
    again = kinds.filter("times > 1").select("core", "content", "first")
    found = rows.join(again, ["core", "content"])
    if keep_first:
        found = found.filter(~(F.col("key").eqNullSafe(F.col("first.key")) & (F.col("start") == F.col("first.start"))))
    return found.select("key", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))


def _unlike(kinds: DataFrame) -> DataFrame:
    """Kinds whose core has others too, with their number as `together`."""
    cores = stored(kinds.groupBy("core").agg(F.count("*").alias("together")).filter("together > 1"), "shared-cores")
    return kinds.join(cores, "core")


def repeated_spans(texts: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Spans (key, start, end) of bytes covered by repeated windows; they may overlap.

    texts has doc_id, key (which tells rows apart) and text.
    """
    found = stored(texts.mapInPandas(_find_stretches(length), _STRETCH), "text-stretches")
    rows, bits = found, bloom.bits_for(found.count(), bits_per_row=8)
    for seed in (1, 2):  # what the first filter lets through by chance, the second mostly stops
        anchors = stored(bloom.build(rows, F.col("core"), bits, seed, least=2), "repeated-anchors")
        rows = bloom.perhaps(rows, F.col("core"), anchors, bits, seed).filter("perhaps").select("row.*")
    rows = stored(rows, "shared-stretches")
    kinds = stored(_kinds(rows), "stretch-kinds")
    spans = [_whole(rows, kinds, length, keep_first)]

    settled = (F.col("times") > 1) & F.lit(not keep_first)
    wanted = stored(_unlike(kinds).select("core", "first.*", settled.alias("settled")), "unlike-stretches")
    places = wanted.groupBy("key").agg(F.collect_list(F.struct("core", "start", "windows", "ahead", "settled")).alias("places"))
    bits = bloom.bits_for(wanted.count())
    held = bloom.perhaps(texts, F.col("key"), bloom.build(wanted, F.col("key"), bits), bits)
    held = held.filter("perhaps").select("row.*").dropDuplicates(["key"]).join(places, "key")
    piece = F.substring(F.col("text").cast("binary"), F.col("place.start").cast("int") + 1, F.col("place.windows") + (length - 1))
    unlike = held.select("doc_id", "key", "text", F.explode("places").alias("place")).select(
        "place.core", "doc_id", "key", "place.start", "place.windows", "place.ahead", F.lit(0).alias("low"),
        F.lit(length - ANCHOR_BYTES + 1).alias("high"), "place.settled", piece.alias("bytes"))
    while True:
        unlike = stored(unlike, "unlike-texts")
        sizes = stored(unlike.groupBy("core").agg(F.count("*").alias("together")), "core-sizes")
        sized = unlike.join(sizes, "core")
        few = sized.filter(F.col("together") <= STRETCHES_TOGETHER).drop("together")
        spans.append(few.repartition("core").sortWithinPartitions("core").mapInPandas(
            _repeated_windows(length, keep_first), "key long, start long, end long"))
        many = sized.filter(F.col("together") > STRETCHES_TOGETHER).drop("together")
        if many.isEmpty():
            break
        rows = stored(many.mapInPandas(_halves(length), _STRETCH + ", low int, high int, settled boolean, bytes binary"), "split-stretches")
        kinds = stored(_kinds(rows, "low", "high", "settled", "bytes"), "stretch-kinds")
        spans.append(_whole(rows.filter(~F.col("settled")), kinds, length, keep_first))
        unlike = _unlike(kinds).select("core", "first.doc_id", "first.key", "first.start", "first.windows", "first.ahead", "first.low", "first.high",
                                       (F.col("first.settled") | settled).alias("settled"), "first.bytes")
    all_spans = spans[0]
    for more in spans[1:]:
        all_spans = all_spans.unionByName(more)
    return all_spans


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for row in frame.itertuples():
            data = (row.text or "").encode()
            removed = np.zeros(len(data) + 2, dtype=bool)
            for start, end in zip(row.starts, row.ends, strict=True):
                removed[start + 1 : end + 1] = True
            kept = np.frombuffer(data, dtype=np.uint8)[~removed[1:-1]].tobytes()
            out.append((row.doc_id, len(data), len(data) - len(kept), int((removed[1:] & ~removed[:-1]).sum()),
                        hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, keep_first: bool = False, texts: bool = True) -> DataFrame:
    """Cut all bytes covered by a string of `length` bytes that also starts elsewhere.

    docs needs doc_id and text; other columns are ignored. Strings are judged
    on the whole texts as given, as UTF-8, within and across documents but
    never over the end of one. With keep_first, the copy with the smallest doc_id and place stays.
    A null text is empty; a row that repeats another is a copy like any other.
    Returns one row per row of docs: doc_id, n_bytes, n_removed, n_spans
    (removed runs), kept_sha256 and, if texts is true, kept: the remaining
    bytes, which may begin or end inside a character.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.filter(F.octet_length("text") >= length)
    # An absent doc_id goes through Python as the lowest integer.
    spans = repeated_spans(whole.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(2**63)))), length, keep_first)
    spans = stored(spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    bits = bloom.bits_for(spans.count())
    tested = bloom.perhaps(rows, F.col("key"), bloom.build(spans, F.col("key"), bits), bits)
    found = tested.filter("perhaps").select("row.*").join(spans, "key", "left")

    def untouched(from_rows: DataFrame) -> DataFrame:
        data: Column = F.col("text").cast("binary")
        return from_rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                                F.lit(0).cast("long").alias("n_spans"), F.sha2(data, 256).alias("kept_sha256"), data.alias("kept"))

    cut = (found.filter("spans IS NOT NULL")
           .select(F.col("doc_id").cast("string"), "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
           .mapInPandas(_cut, "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
           .withColumn("doc_id", F.col("doc_id").cast("long")))
    result = (cut.unionByName(untouched(found.filter("spans IS NULL")))
              .unionByName(untouched(tested.filter(~F.col("perhaps")).select("row.*"))))
    return result if texts else result.drop("kept")
