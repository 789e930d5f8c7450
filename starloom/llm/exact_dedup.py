"""Exact removal of documents with the same text, by two passes of Bloom filtering.

The first pass marks the filter bits that more than one text hash hits. Texts
on other bits are unique and go straight to the result. The second pass does
the same with an independent hash over the suspects only, which leaves hardly
any false ones. Only what then remains is shuffled and grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import bloom
from starloom.llm.storage import stored

EXACT_COPIES_SQL = """
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256,
             max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
             count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size
      FROM documents)
"""


def _digest():
    return F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)


def _split(rows: DataFrame, filters: list[tuple[DataFrame, int, int]]) -> tuple[DataFrame, DataFrame]:
    """Rows whose text_sha256 may occur again, and rows whose surely does not."""
    unique = []
    for words, bits, seed in filters:
        tested = bloom.perhaps(rows, F.col("text_sha256"), words, bits, seed)
        unique.append(tested.filter(~F.col("perhaps")).select("row.*"))
        rows = tested.filter("perhaps").select("row.*")
    return rows, unique[0].unionByName(unique[1])


def _repeat_filters(digests: DataFrame) -> list[tuple[DataFrame, int, int]]:
    bits = bloom.bits_for(digests.count())
    first = stored(bloom.build(digests, F.col("text_sha256"), bits, seed=1, least=2), "repeat-filter")
    suspects = (bloom.perhaps(digests, F.col("text_sha256"), first, bits, seed=1)
                .filter("perhaps").select("row.*"))
    second = stored(bloom.build(suspects, F.col("text_sha256"), bits, seed=2, least=2), "repeat-filter")
    return [(first, bits, 1), (second, bits, 2)]


def _groups(suspects: DataFrame) -> DataFrame:
    """Survivor and size of each text; summed before the shuffle and stored, so that
    adaptive execution can split the join of a text with very many copies."""
    return stored(suspects.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")


def label_copies(docs: DataFrame) -> DataFrame:
    """Say for each document which document with the same text stays.

    docs needs doc_id and text; other columns are ignored. A null text equals
    an empty one. Of equal texts the row with the largest doc_id stays; a null
    doc_id stays only where no other has the text. Rows that repeat a doc_id
    and its text get the same labels. Returns one row per row of docs: doc_id,
    keep_id, group_size, kept and text_sha256. An empty table gives an empty one.
    """
    digests = stored(docs.select("doc_id", _digest().alias("text_sha256")), "text-digests")
    suspects, unique = _split(digests, _repeat_filters(digests))
    labelled = suspects.join(_groups(suspects), "text_sha256").unionByName(
        unique.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}))
    return labelled.select("doc_id", "keep_id", "group_size",
                           F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """docs with one row for each text, the one with the largest doc_id.

    All columns are kept, whatever their names. Whole rows are shuffled only
    for texts that may occur again. Of rows that repeat both doc_id and text
    one stays.
    """
    digests = stored(docs.select("doc_id", _digest().alias("text_sha256")), "text-digests")
    filters = _repeat_filters(digests)
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id"), _digest().alias("text_sha256"))
    suspects, unique = _split(rows, filters)
    survivors = (suspects.join(_groups(_split(digests, filters)[0]), "text_sha256")
                 .filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
                 .dropDuplicates(["text_sha256"]))
    return unique.select("document.*").unionByName(survivors.select("document.*"))
