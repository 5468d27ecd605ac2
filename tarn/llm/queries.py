"""The operators applied to whole tables of a dataset folder.

Tokenizer files are taken from the folder in TOKENIZER_DIR."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm import (collocations, common_lines, line_quality, near_duplicates, order_minhash, packing,
                      repeated_passages, sentence_pieces, shards, warc)
from tarn.session import work_dir
from tarn.sources.files import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good is each document's text, by a model trained on its labels?"""
    docs = read_table(spark, root, "documents")
    model = line_quality.train(docs, read_table(spark, root, "labels"))
    return line_quality.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", line_quality.held_out().alias("held_out"), "score", "predicted")


def order_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How alike are a document, an edited copy and the next document?"""
    return order_minhash.fingerprint_edits(read_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where does each piece of a document lie in the training sequences?"""
    return packing.pack_documents(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near duplicates of each other?"""
    return near_duplicates.duplicate_classes(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, read the archives back, and list their records."""
    path = work_dir(spark, "archives")
    warc.write_pages(read_table(spark, root, "pages"), path, date)
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")
    return warc.read_archives(spark, path, payloads=False).where("type is not null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))


def piece_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Does every text survive encoding to subword pieces and back?"""
    return sentence_pieces.round_trips(read_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))


def sharded_documents(spark: SparkSession, root: str, count: int = 40) -> DataFrame:
    """Which shard holds each document, and which would with one shard more?"""
    return shards.shard_documents(
        read_table(spark, root, "documents"), shards.shard_tree(count), shards.shard_tree(count + 1)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and what is left?"""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, and with which counts?"""
    return common_lines.judge_documents(read_table(spark, root, "documents"))[0]


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Which phrases of each language belong together?"""
    return collocations.collocations(read_table(spark, root, "documents"))
