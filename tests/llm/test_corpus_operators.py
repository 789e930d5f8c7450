"""Corpus operators on small made-up rows, compared with brute force or round trips.

All texts, pages, calls and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import random
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import (exact_dedup, html_text, huffman, jobs, mixing, near_dedup, pieces, quality, repeated_text,
                          token_files, tool_calls, topk)
from starloom.session import fresh_folder
from tests.conftest import data_dir
from tests.frames import assert_same_rows

WORDS = "the of and river stone light paper cloud window garden seven silver quiet morning letter".split()
SCHEMA = "doc_id long, text string, source string, row string, perhaps long, bits string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words))


def edited(text: str, *places: int) -> str:
    words = text.split(" ")
    for p in places:
        words[p] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long, shared = prose(1, 120), prose(2, 60)
    return [None, "", " \n", "one", "One", "é 語 😀 ▁", long, long, edited(long, 60), edited(long, 60, 118), shared,
            prose(3, 40) + " " + shared, shared + "\n" + prose(4, 900), "x" * 3000, "y" * 250, prose(5, 4)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with sources, a row without an id, and columns named like internal ones."""
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "r", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, prose(9, 30), None, None, None, None)], SCHEMA).repartition(3)


def by_id(frame) -> dict:
    return {None if pd.isna(r["doc_id"]) else int(r["doc_id"]): r for r in frame.toPandas().to_dict("records")}


def test_exact_copies(docs, texts):
    got = by_id(exact_dedup.label_copies(docs))
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert got[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len({t or "" for t in texts}) + 1


@pytest.mark.parametrize(("job", "sql"), [(jobs.exact_copies, exact_dedup.EXACT_COPIES_SQL),
                                          (jobs.nearest_vectors, topk.NEAREST_VECTORS_SQL)])
def test_reference_sql(spark, job, sql):
    folder, connection = data_dir("sf0.01"), duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    assert_same_rows(job(spark, folder).toPandas(), connection.execute(sql).df())


def shingles(text: str | None) -> set:
    words = [w for w in (text or "").lower().replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("node_size", [256, 2])
def test_near_copies(docs, texts, node_size, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_DOCUMENTS", node_size)
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = by_id(near_dedup.group_near_copies(docs))
    assert [(got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) for i in range(len(texts))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]
    assert near_dedup.drop_near_copies(docs).count() == len(set(group)) + 1


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("together", [1000, 1])
def test_repeated_text(docs, texts, keep_first, together, monkeypatch):
    monkeypatch.setattr(repeated_text, "STRETCHES_TOGETHER", together)
    got = by_id(repeated_text.remove_repeated_text(docs, keep_first=keep_first))
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, list] = {}
    for i, d in enumerate(data):
        for at in range(len(d) - 199):
            places.setdefault(d[at : at + 200], []).append((i, at))
    for i, d in enumerate(data):
        gone = set()
        for at in range(len(d) - 199):
            found = places[d[at : at + 200]]
            if len(found) > 1 and not (keep_first and found[0] == (i, at)):
                gone.update(range(at, at + 200))
        assert bytes(got[i]["kept"]) == bytes(b for at, b in enumerate(d) if at not in gone)
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (len(gone), len([g for g in gone if g - 1 not in gone]))


def test_mixing(spark, docs):
    rows = [(i, f"s{i % 4}" if i % 4 else None, "w " * (1 + i % 9)) for i in range(4000)] + [(5000, "z", "w " * 50)]
    made = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(made).toPandas()
    assert got.equals(mixing.mix(made).toPandas()) or sorted(got.doc_id) == list(made.toPandas().doc_id.sort_values())
    sums = got.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (sums["size"] == sums["source_size"]).all() and sums["target"].sum() == pytest.approx(sums["size"].sum())
    assert (abs(sums["taken"] - sums["target"]) <= 50).all() and (got["taken"] <= 3 * got["size"]).all()
    assert sums.loc["z", "target"] == 150  # weight 2 asks for far more than three times its 50 words
    assert sums.loc["s1", "target"] == pytest.approx(5 * sums.loc["s3", "target"])
    assert mixing.mix(docs).count() == docs.count() and mixing.mixed_documents(docs).columns == docs.columns


def test_targets_match_repeated_clamping(spark):
    sizes = {f"s{i:02}": 10 ** (i % 5) + i for i in range(17)}
    got = {r.source: r.target for r in mixing.targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sizes)}
    free, left, expected = set(sizes), float(sum(sizes.values())), {}
    while over := {s for s in free if left * weights[s] / sum(weights[x] for x in free) > 3 * sizes[s]}:
        expected |= {s: 3.0 * sizes[s] for s in over}
        free -= over
        left = sum(sizes.values()) - sum(expected.values())
    expected |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    assert got == pytest.approx(expected)


def test_nearest_breaks_ties_and_skips_unusable_vectors(spark):
    rows = [(0, [0.5, 0.25]), (50, [1.0, float("nan")]), (3, None), (4, [None, 1.0]), (9, [1.0]), (7, [1.0, 0.0]), (8, [1.0, 0.0]),
            (8, [1.0, 0.0]), (1, [-1.0, 0.001])]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = topk.nearest(made, F.col("vec_id") % 50 == 0, k=3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 7, 32768), (0, 2, 8, 32768), (0, 3, 9, 32768)]
    assert topk.nearest(made.limit(0), F.lit(True)).count() == 0


def test_quality_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held = jobs.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    assert (held["predicted"] == held["quality"]).mean() > 0.97 and held["score"].between(0, 1).all()


def test_quality_without_labels(spark, docs):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(docs, labels).collect()} == {0.5}
    assert quality.good_documents(docs, labels).columns == docs.columns
    few = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    assert quality.score_documents(docs, few).count() == docs.count()


def test_huffman_codes():
    draw = np.random.default_rng(0)
    for n in (1, 2, 3, 300, 5000):
        ids = np.minimum(draw.zipf(1.3, 20_000), n) * 7
        symbols, counts = np.unique(ids, return_counts=True)
        lengths = huffman.code_lengths(counts, 14)
        assert lengths.max() <= 14 and (2.0 ** -lengths).sum() <= 1
        book = huffman.Codebook.from_lengths(symbols, lengths)
        payload, checkpoints = book.encode(ids)
        assert (book.decode(payload, checkpoints, len(ids)) == ids).all()
    assert sorted(huffman.code_lengths(np.array([1, 1, 2, 4, 8]))) == [1, 2, 3, 4, 4]
    assert sorted(huffman.code_lengths(np.array([1, 1, 2, 4, 8]), 3)) == [1, 3, 3, 3, 3]


def test_token_files(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 100)
    definition = token_files.tokenizer_definition("word_bpe_49k.json")
    folder, tokenizer = fresh_folder(spark, "token-test"), Tokenizer.from_str(definition)
    token_files.write(docs, folder, definition, end_id=2)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in [prose(9, 30), *texts]]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    whole = token_files.read(spark, folder).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.ids) for r in whole] == list(zip([None, *range(len(texts))], starts, ids))
    digests = token_files.read(spark, folder, digest=True).orderBy("start").collect()
    assert [r.ids_crc32 for r in digests] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]


def test_sampled_pieces(docs, texts):
    model = pieces.model_file("piece_bpe_32k.model")
    first, again = by_id(pieces.encode(docs, model)), by_id(pieces.encode(docs.repartition(1), model))
    assert all(r["restored"] for r in first.values()) and len(first) == len(texts) + 1
    assert all(list(first[i]["pieces"]) == list(again[i]["pieces"]) for i in first)
    loaded = pieces.PieceModel.load(model)
    drawn = [tuple(x) for x in loaded.sample(["the cat"] * 4000, np.arange(4000))]
    spelled = {tuple(loaded.spelled[i] for i in d) for d in drawn}
    assert (b" the", b" cat") in spelled and all(b"".join(s) == b" the cat" for s in spelled)


def test_main_text():
    page = """<html><head><title>Site<body class="has-sidebar"><header>The name of the site and a slogan for it</header>
      <div class="cookie-notice">We and the others use cookies to be with you all day long, wherever you are on the site.</div>
      <div id=content><h2>Title &lt;b&gt;</h2><p>This is the text of an article that is long enough for the rules to decide on it.
      <p>Yes &amp; no.&nbsp;OK<script>var t = "</p>";</script><ul><li><a href=x>More of this</a></li></ul></div>
      <section class="comments"><p>I like this article and the other one that was here before it, it is the best.</p></section>
      <form>Name <input name=a></form><footer>(c) the site</footer>"""
    assert html_text.main_text(page) == ("Title <b>\nThis is the text of an article that is long enough for the rules to "
                                         "decide on it.\nYes & no. OK")
    assert html_text.main_text("<nav>Menu</nav><article><h1>Short.</h1></article>") == "Short."
    assert html_text.main_text("") == "" and html_text.main_text("<p <a '\"<") == ""


def test_tool_calls(spark):
    calls = [(1, 1, "a", "find", '{"limit": 3, "query": "x"}', None), (1, 2, "b", "find", '{"limit": "3", "z": {"b": 1, "a": 2}}', "a"),
             (1, 3, "c", "other", "{}", "b"), (1, 4, "d", "find", "oops", "d"), (None,) * 6, (1, 1, "a", "find", '{"limit": 3, "query": "x"}', None)]
    linked = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, after string"),
        spark.createDataFrame([(1, 2, "a", "found"), (1, 9, "lost", "?")], "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("find", "query", "string", True), ("find", "limit", "integer", False)],
                              "tool string, name string, kind string, required boolean"))
    got = {r.call_id: r for r in linked.collect()}
    assert {c: r.depth for c, r in got.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "lost": None, None: 0}
    assert got["a"].message == '{"arguments":{"limit":3,"query":"x"},"call_id":"a","result":"found","tool":"find"}'
    assert list(json.loads(got["b"].message)["arguments"]["z"]) == ["a", "b"]
    assert got["b"].errors == ["limit is no integer", "missing query", "unknown z"]
    assert got["c"].errors == ["unknown tool"] and got["lost"].errors == ["no call"]


def test_tool_calls_without_an_id_stay_apart(spark):
    """Made-up calls: two equal ones without an id, two that build on the same call, and results that name no call."""
    calls = [(1, 1, "a", "find", "{}", None), (1, 2, None, "find", "{}", "a"), (1, 2, None, "find", "{}", "a"),
             (1, 3, "b", "find", '{"x": null}', "a"), (1, 4, "c", "find", "{}", "b"), (2, 1, None, None, None, None)]
    results = [(1, 2, None, "one"), (1, 2, None, "one"), (None, 5, None, None), (1, 4, "b", "two")]
    rows = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("find", "x", "string", False)], "tool string, name string, kind string, required boolean")).collect()
    called = [r for r in rows if r.errors != ["no call"]]
    assert sorted((r.conv_id, r.turn, r.call_id or "", r.depth) for r in called) == [
        (1, 1, "a", 0), (1, 2, "", 1), (1, 2, "", 1), (1, 3, "b", 1), (1, 4, "c", 2), (2, 1, "", 0)]
    messages = {r.call_id: json.loads(r.message) for r in called}
    assert messages["b"] == {"arguments": {"x": None}, "call_id": "b", "result": "two", "tool": "find"}
    assert messages["c"] == {"arguments": {}, "call_id": "c", "result": None, "tool": "find"}
    assert sorted(str(json.loads(r.message)["result"]) for r in rows if r.errors == ["no call"]) == ["None", "one", "one"]


def test_empty_tables(docs):
    none = docs.limit(0)
    model, definition = pieces.model_file("piece_bpe_32k.model"), token_files.tokenizer_definition("word_bpe_49k.json")
    folder = fresh_folder(docs.sparkSession, "token-test")
    token_files.write(none, folder, definition, end_id=2)
    for result in (exact_dedup.label_copies(none), exact_dedup.drop_copies(none), near_dedup.group_near_copies(none),
                   mixing.mix(none), repeated_text.remove_repeated_text(none), pieces.encode(none, model),
                   quality.score_documents(none, none.selectExpr("doc_id", "0 AS quality")),
                   token_files.read(docs.sparkSession, folder)):
        assert result.count() == 0
