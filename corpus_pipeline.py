"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns a DataFrame that is stored before the next begins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarn.llm import common_lines, line_quality, near_duplicates, packing, repeated_passages
from tarn.session import work_dir
from tarn.sources.files import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines the quality model calls good."""
    model = line_quality.train(docs, read_table(spark, sf_dir, "labels"))
    return line_quality.score_documents(docs, model).where("predicted = 1").select(*docs.columns)


def ruled_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their common lines."""
    return common_lines.cleaned_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def unrepeated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return repeated_passages.without_repeats(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, each piece with its place in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                                  with_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", ruled_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", unrepeated_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the last one's result."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
