"""Collocations compared with counting everything in one dictionary. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from starloom.llm import phrases

SCHEMA = "lang string, text string, size string, words int, n long"


def plain_collocations(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    uses: dict[str, Counter] = defaultdict(Counter)
    words: Counter = Counter()
    for lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = [w for w in re.split(r"[ \t]+", piece) if w]
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                uses[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in uses.items():
        frequent = {p for p, n in count.items() if n >= least and len(p) > 1}
        covered = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * count[p] >= 80 * count[p[i:j]]}
        scored = []
        for p in frequent - covered:
            score, _, left, right = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(3)
    vocabulary = "new York city of the é ß river-bank don't 語 \x00 A Z 12 x y".split(" ")
    texts = ["".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(draw.randrange(60)))
             for _ in range(300)]
    held = [(draw.choice(["en", "en", "en", "fr", None, "und"]), t, "x", 1, 2) for t in texts]
    return [*held, *held[:20], ("en", None, None, None, None), ("xx", "", None, None, None), ("en", "word " * 5000, "", 0, 0)]


def test_equal_to_plain_counting(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(map(tuple, phrases.collocations(docs, least=5, top=40).collect()))
    assert got == plain_collocations(rows, 4, 5, 40) and len({r[0] for r in got}) == 3


def test_ranks_dealt_over_several_tasks(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "_TOP_ROWS", 10)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, phrases.collocations(docs, longest=3, least=3, top=15).collect()))
    assert got == plain_collocations(rows, 3, 3, 15)


def test_counts_over_several_ranges(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_BYTES", 500)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {(r["lang"], r["phrase"]): r["n"] for r in phrases.frequent_phrases(docs, longest=1, least=20).collect()}
    words = Counter((lang or "und", w) for lang, text, *_ in rows
                    for w in re.split(r"[ \t.,;:!?\n-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w)
    assert got == {w: n for w, n in words.items() if n >= 20}


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_task_gets_few_blocks_at_a_time(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 500)
    monkeypatch.setattr(phrases, "TASK_BYTES", 2000)
    blocks = phrases._text_blocks(spark.createDataFrame(rows, SCHEMA).repartition(1))
    counts = phrases._frequent_phrases(blocks, 2, 20)
    total = sum(len(text.encode()) for _, text, *_ in rows if text)
    assert counts.rdd.getNumPartitions() > total // 4000
    assert counts.filter("phrase = 'word word'").first()["n"] >= 4999
