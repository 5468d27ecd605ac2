"""Quality rules: text counts per document, and lines that a host repeats.

A line that many documents of one host carry (menus, notices, footers) says
nothing about the document it stands in. Such lines are found by counting,
for each host, the distinct texts that hold each normalised line, then taken
out; a document of which little remains is rejected."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.bytetext import ByteText, pieces, repeated, seen_before, signed, windows, within
from tarn.session import work_dir

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SCHEMA = ("doc_id long, host string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, lines array<struct<line: long, words: int, nth: int>>")
_LINE = pa.struct([("line", pa.int64()), ("words", pa.int32()), ("nth", pa.int32())])


def _lowered(text: ByteText) -> ByteText:
    data = text.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    return ByteText(data, text.offsets)


def _measure(text: ByteText) -> dict[str, np.ndarray]:
    """The counts of each text, and its lines that hold a word."""
    n, inside = len(text), text.in_word()
    start, end, doc = text.words()
    per_doc = lambda which: np.bincount(which, minlength=n).astype(np.int64)
    gram, first = windows(text.identities(start, end), doc, 8)
    edge = np.zeros(len(start) + 1, np.int64)
    again = first[repeated(within(gram, doc[first]))]
    np.add.at(edge, again, 1)
    np.add.at(edge, again + 8, -1)
    covered = np.cumsum(edge)[:-1] > 0

    a, b, owner = text.lines()
    nth = np.arange(len(a)) - np.searchsorted(owner, owner)
    words = np.searchsorted(start, b) - np.searchsorted(start, a)
    full = words > 0
    a, b, owner, nth, words = a[full], b[full], owner[full], nth[full], words[full]
    # Normalised line: lower case, from its first to its last word.
    first_word = np.searchsorted(start, a)
    line = _lowered(text).identities(start[first_word], end[first_word + words - 1])
    return {
        "text_hash": signed(text.identities(text.offsets[:-1], text.offsets[1:])),
        "n_words": per_doc(doc), "word_chars": text.per_text(inside & text.characters()),
        "n_symbols": text.per_text(_SYMBOL[text.data]),
        "n_dup_lines": per_doc(owner[seen_before(within(text.identities(a, b), owner))]),
        "n_repeat_words": per_doc(doc[covered]),
        "owner": owner, "line": signed(line),
        "words": words.astype(np.int32), "nth": nth.astype(np.int32),
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, text in pieces(batch.column("text")):
            m = _measure(text)
            cuts = np.searchsorted(m["owner"], np.arange(len(text) + 1)).astype(np.int32)
            lines = pa.StructArray.from_arrays([pa.array(m[f.name]) for f in _LINE], fields=list(_LINE))
            counts = ["text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
            own = batch.slice(first, len(text))
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("host"), *(pa.array(m[c]) for c in counts),
                 pa.ListArray.from_arrays(pa.array(cuts), lines)],
                names=["doc_id", "host", *counts, "lines"])


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts and hashed lines of every text, stored once in the shared work
    area because the rules read them several times."""
    spark = docs.sparkSession
    path = work_dir(spark, "measured-lines")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), "text")
     .mapInArrow(_rows, _SCHEMA).write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def common_lines(measures: DataFrame, min_documents: int = 10, max_share: float = 0.01) -> DataFrame:
    """Lines (host, line) above the limit: found in more than ``max_share`` of
    the host's documents, and in at least ``min_documents``.

    Documents with equal texts count as one, in the share as well. So a page
    that was crawled a thousand times keeps its text, while a footer under a
    thousand texts goes."""
    lines = measures.select("host", "text_hash", F.inline("lines"))
    hosts = measures.select("host", "text_hash").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    found = (lines.select("host", "line", "text_hash").distinct()
             .groupBy("host", "line").agg(F.count(F.lit(1)).alias("found"))
             .where(F.col("found") >= min_documents))
    return (found.join(hosts, found.host.eqNullSafe(hosts.host))
            .where(F.col("found") > max_share * F.col("documents"))
            .select(found.host, "line"))


def _common_in(measures: DataFrame, common: DataFrame) -> DataFrame:
    """Each document's lines that are above the limit."""
    lines = measures.select("doc_id", "host", F.inline("lines"))
    return lines.join(common.withColumnRenamed("host", "of"),
                      lines.host.eqNullSafe(F.col("of")) & (lines.line == common.line)).select(
        "doc_id", "words", "nth")


def judge_documents(docs: DataFrame, host: str = "source", min_share_left: float = 0.1,
                    **limits) -> tuple[DataFrame, DataFrame]:
    """Apply the rules to ``docs`` (doc_id, text and the host column).

    Returns one row per document with its counts, ``base_failed``,
    ``n_common_words`` and ``kept``, and the line numbers to take out as
    (doc_id, common array<int>), counted from 0. A document is rejected if it
    has under 20 words, if over 30 % of its words lie in repeated 8-word runs,
    or if under ``min_share_left`` of its words are left without common lines.
    NULL counts as an empty text, and a NULL host is a host. ``doc_id`` must
    be unique; other columns are ignored."""
    measures = measured(docs, host)
    found = (_common_in(measures, common_lines(measures, **limits)).groupBy("doc_id")
             .agg(F.sum("words").alias("n_common_words"), F.sort_array(F.collect_list("nth")).alias("common")))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    common_words = F.coalesce("n_common_words", F.lit(0))
    verdicts = (measures.drop("lines", "host", "text_hash").join(found, "doc_id", "left")
                .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        base_failed.alias("base_failed"),
                        (~base_failed & (F.col("n_words") - common_words
                                         >= min_share_left * F.col("n_words"))).alias("kept"),
                        common_words.alias("n_common_words"), "common"))
    return verdicts.drop("common"), verdicts.where("kept").select("doc_id", "common")


def cleaned_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that pass, without their common lines; same columns.

    A row without ``doc_id`` is left out, because no verdict can be tied to it."""
    _, kept = judge_documents(docs, host, **limits)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row"))
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("common", i)), "\n")
    text = F.when(F.col("common").isNull(), F.col("row.text")).otherwise(left)
    # Repeated rows have equal verdicts; one of them serves all.
    kept = kept.groupBy(F.col("doc_id").alias("id")).agg(F.first("common").alias("common"))
    out = rows.join(kept, "id").withColumn("text", text)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
