"""Runnable corpus jobs: each takes a session and the folder of the tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (exact_dedup, html_text, mixing, near_dedup, packing, phrases, pieces, quality, repeated_text,
                          token_files, topk)
from starloom.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_dedup.label_copies(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to weights 5, 2 and 1."""
    return mixing.mix(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners, by inner product, of every fiftieth vector."""
    return topk.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids never takes part in learning."""
    return quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Huffman-coded token files, read them back and sum up each document's ids."""
    target = fresh_folder(spark, "token-files")
    token_files.write(_table(spark, folder, "documents"), target,
                      token_files.tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return token_files.read(spark, target, digest=True)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, folder, "pages"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled subword segmentation of every document, checked by decoding it."""
    return pieces.encode(_table(spark, folder, "documents"), pieces.model_file("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word shingles agree to 85 percent."""
    return near_dedup.group_near_copies(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that occur again."""
    return repeated_text.remove_repeated_text(_table(spark, folder, "documents"), texts=False)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences of 2048 ids, read them back and say where each piece lies."""
    target = fresh_folder(spark, "packed-sequences")
    packing.write(_table(spark, folder, "documents"), target, token_files.tokenizer_definition("word_bpe_49k.json"), end_id=0)
    return packing.read_pieces(spark, target).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return phrases.collocations(_table(spark, folder, "documents"))
