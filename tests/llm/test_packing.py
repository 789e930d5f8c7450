"""Packed sequences compared with the tokenizer's own ids. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import packing, token_files
from starloom.session import fresh_folder

SCHEMA = "doc_id long, text string, part int, length string"


@pytest.mark.parametrize("capacity", [1, 7, 64, 2048])
def test_plan_holds_every_piece_once(capacity):
    draw = random.Random(capacity)
    for kind in range(4):
        lengths = [[], [1] * 500, [capacity] * 3, [min(capacity, 1 + int(draw.expovariate(5 / capacity))) for _ in range(900)]][kind]
        placed: Counter = Counter()
        sequences = 0
        for pattern, times in packing.plan(dict(Counter(lengths)), capacity):
            assert times > 0 and sum(length * n for length, n in pattern) <= capacity
            sequences += times
            for length, n in pattern:
                placed[length] += n * times
        assert placed == Counter(lengths)
        assert sequences == -(-sum(lengths) // capacity)


def test_exact_sums_respect_what_is_left():
    left = [0, 0, 3, 1, 0, 1, 0, 0, 0]
    sums = packing._ExactSums(left)
    assert sums.find(8, 2) == (5, 3) and sums.find(6, 2) is None and sorted(sums.find(6, 3)) == [2, 2, 2]
    left[5] = 0
    assert sums.find(8, 2) is None


def test_sequences_hold_all_ids(spark):
    definition = token_files.tokenizer_definition("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    texts = [None, "", " \n", "one", "One two", "one", "é 語 😀", "river stone " * 40, "light, paper. " * 15, *["a b c"] * 30]
    docs = spark.createDataFrame([*[(i, t, 1, "x") for i, t in enumerate(texts)], (None, "no id", 2, None), (3, "one", 1, "x")],
                                 SCHEMA).repartition(3)
    folder = fresh_folder(spark, "packed")
    packing.write(docs, folder, definition, end_id=7, capacity=16)
    wanted: Counter = Counter()
    for doc_id, text, *_ in docs.collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        wanted.update((doc_id, i // 16, i, tuple(ids[i : i + 16])) for i in range(0, len(ids), 16))
    pieces = packing.read_pieces(spark, folder).toPandas().sort_values(["sequence_id", "offset"])
    got = Counter((None if np.isnan(p.doc_id) else int(p.doc_id), p.piece, p.start, tuple(np.frombuffer(p.ids, "<u4").tolist()))
                  for p in pieces.itertuples())
    assert got == wanted
    lengths = pieces.groupby("sequence_id")["length"]
    assert (lengths.cumsum() - pieces["length"] == pieces["offset"]).all() and lengths.sum().max() <= 16
    assert pieces["sequence_id"].nunique() == -(-pieces["length"].sum() // 16)


def test_no_documents(spark):
    folder = fresh_folder(spark, "packed")
    packing.write(spark.createDataFrame([], SCHEMA), folder, token_files.tokenizer_definition("word_bpe_49k.json"), end_id=0)
    assert packing.read_pieces(spark, folder).count() == 0
