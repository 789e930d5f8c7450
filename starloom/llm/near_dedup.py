"""Groups of nearly equal documents, by a similarity join along chosen paths.

Documents are sets of word shingles. Each of several independent trees sends a
document down a path that its own minwise tokens choose: similar sets share
most of these tokens and so tend to stay together, others part at once. A node
with few documents is compared exhaustively by signature; one with many
branches by the next token. A link at the threshold is missed by all trees
with a chance under 0.0001.

Candidates found in this way are gathered into loose groups. Inside those,
all pairs are compared by their full sets, and the confirmed links give the
final groups. Equal sets are one member throughout, so any number of copies
costs no more than one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import bloom
from starloom.llm.batches import map_runs
from starloom.llm.hashing import BASE, powers, shingle_sets
from starloom.llm.storage import stored
from starloom.operators.graph import connected_components

PERCENT = 85
TREES = 10
LEVELS = 3
#: Larger nodes branch again; those of the last level are compared in pairs of blocks.
NODE_DOCUMENTS = 256
_TOKENS = 64
#: Signatures of _TOKENS tokens that agree less are not looked at again: four standard errors under the threshold.
_SLACK = 0.18
_TEXTS_AT_ONCE = 200


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """For each of _TOKENS hash functions a token of the shingle with the smallest hash."""
    factors = powers(BASE, _TOKENS + 1)[1:]
    least = np.full(_TOKENS, 2**64 - 1, dtype=np.uint64)
    for first in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[first : first + 1024, None] * factors).min(axis=0))
    return (least >> np.uint64(16)).astype(np.uint32).view(np.int32)


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for first in range(0, len(frame), _TEXTS_AT_ONCE):
            part = frame.iloc[first : first + _TEXTS_AT_ONCE]
            sets = shingle_sets([(t or "").encode() for t in part["text"]])
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                "same": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "tokens": [_minwise(s) for s in sets]})


def _groups_of(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the lowest row that it reaches."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def _edges(members: np.ndarray, linked: np.ndarray) -> pd.DataFrame | None:
    """Links each member to the first of its group; members are in ascending order."""
    label = _groups_of(linked)
    led = label != np.arange(len(label))
    return pd.DataFrame({"a": members[led], "b": members[label[led]]}) if led.any() else None


def _compare_signatures(least: float) -> Callable:
    def compare(node: dict[str, np.ndarray]) -> pd.DataFrame | None:
        order = np.argsort(node["member"], kind="stable")
        tokens = np.stack(node["tokens"][order])
        alike = np.stack([(tokens == row).mean(axis=1) for row in tokens])
        return _edges(node["member"][order], alike >= least)

    return compare


def _compare_sets(percent: int) -> Callable:
    def compare(block: dict[str, np.ndarray]) -> pd.DataFrame | None:
        order = np.argsort(block["member"], kind="stable")
        sets = shingle_sets([(t or "").encode() for t in block["text"][order]])
        sizes = np.array([len(s) for s in sets])
        _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), holders[column] > 1
        number = np.cumsum(holders > 1) - 1
        row, column = row[shared], number[column[shared]]
        common = np.zeros((len(sets), len(sets)))
        by_column = np.argsort(column, kind="stable")
        row, column = row[by_column], column[by_column]
        for first in range(0, int(column.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            holds = np.zeros((len(sets), 4096), dtype=np.float32)
            holds[row[a:b], column[a:b] - first] = 1
            common += holds @ holds.T
        return _edges(block["member"][order], 100 * common >= percent * (sizes[:, None] + sizes - common))

    return compare


def _in_blocks(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Add `block`: groups of at most NODE_DOCUMENTS whole, larger ones as pairs of parts, so that
    any two members meet in a block of at most about twice that size."""
    parts = F.ceil(F.col(size) / NODE_DOCUMENTS).cast("int")
    own = F.pmod(F.xxhash64("member", F.lit(7)), parts).cast("int")
    meets = F.when(parts <= 2, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), parts - 1), lambda other: other != own))
    return (rows.withColumn("own", own).withColumn("parts", parts).withColumn("other", F.explode(meets))
            .withColumn("block", F.when(F.col("parts") <= 2, F.xxhash64(group)).otherwise(
                F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))))


def _candidates(members: DataFrame, trees: int, levels: int, least: float) -> DataFrame:
    """Edges (a, b) that join members with similar signatures, directly or through others."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    rows = members.select("member", "tokens", tree.alias("tree")).select(
        "member", "tree", F.slice("tokens", F.col("tree") * levels + 1, levels).alias("path"))
    leaves = []
    for level in range(1, levels + 1):
        rows = rows.withColumn("node", F.xxhash64("tree", F.slice("path", 1, level)))
        counts = stored(rows.groupBy("node").agg(F.count("*").alias("documents")).filter("documents > 1"), "tree-nodes")
        shared = stored(rows.join(counts, "node"), "tree-rows")
        small = F.lit(True) if level == levels else F.col("documents") <= NODE_DOCUMENTS
        leaves.append(_in_blocks(shared.filter(small), "node", "documents").select("member", "block"))
        rows = shared.filter(~small).drop("node", "documents")
        if level < levels and rows.isEmpty():
            break
    found = leaves[0]
    for more in leaves[1:]:
        found = found.unionByName(more)
    return map_runs(found.join(members.select("member", "tokens"), "member"), "block",
                    _compare_signatures(least), "a long, b long").distinct()


def group_near_copies(docs: DataFrame, percent: int = PERCENT, trees: int = TREES, levels: int = LEVELS) -> DataFrame:
    """Put documents into groups that are linked by similarity, directly or through others.

    docs needs doc_id and text; other columns are ignored. Words are runs of
    characters other than ASCII white space, with A-Z in lower case. A document
    is the set of its runs of five words; with fewer words it is the whole sequence. Two
    documents are linked if their sets have at least `percent` of their union in common. Documents
    without words, or with a null text or doc_id, are linked with nothing.
    Rows that share a doc_id count as one document.

    Returns one row per row of docs: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether doc_id is that one).
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = texts.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        _signatures, "doc_id string, n_shingles long, same binary, tokens array<int>")
    known = stored(known.withColumn("doc_id", F.col("doc_id").cast("long")), "shingle-signatures")
    members = stored(known.filter("doc_id IS NOT NULL AND same IS NOT NULL").groupBy("same").agg(
        F.min(F.struct("doc_id", "tokens")).alias("first"), F.count("*").alias("copies"))
        .select("same", "copies", F.col("first.doc_id").alias("member"), "first.tokens"), "shingle-sets")

    candidates = stored(_candidates(members, trees, levels, percent / 100 - _SLACK), "candidate-edges")
    ends = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    loose = stored(connected_components(ends, candidates).withColumnRenamed("node", "member"), "loose-groups")
    sizes = loose.groupBy("component").agg(F.count("*").alias("documents"))
    bits = bloom.bits_for(loose.count())
    wanted = bloom.perhaps(texts, F.col("doc_id"), bloom.build(loose, F.col("member"), bits), bits)
    blocks = _in_blocks(loose.join(stored(sizes, "loose-sizes"), "component"), "component", "documents")
    compared = blocks.select("member", "block").join(
        wanted.filter("perhaps").select(F.col("row.doc_id").alias("member"), "row.text"), "member")
    links = stored(map_runs(compared, "block", _compare_sets(percent), "a long, b long").distinct(), "confirmed-links")

    linked = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), links)
    groups = stored(members.select("same", "member", "copies").join(linked, F.col("member") == F.col("node"), "left")
                    .select("same", F.coalesce("component", "member").alias("component"), "copies",
                            F.col("component").isNotNull().alias("linked"))
                    .filter("linked OR copies > 1"), "near-copy-groups")
    return known.join(groups, "same", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """docs without the documents that a nearly equal one with a smaller doc_id stands for; all columns stay."""
    dropped = stored(group_near_copies(docs, percent).filter(~F.col("kept")).select("doc_id"), "near-copies")
    bits = bloom.bits_for(dropped.count())
    tested = bloom.perhaps(docs, F.col("doc_id").cast("long"), bloom.build(dropped, F.col("doc_id"), bits), bits)
    checked = tested.filter("perhaps").join(
        dropped, F.col("row.doc_id").cast("long") == dropped["doc_id"], "left_anti")
    return tested.filter(~F.col("perhaps")).select("row.*").unionByName(checked.select("row.*"))
