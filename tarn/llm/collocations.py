"""Collocations: phrases that occur far more often than their parts suggest.

Phrases are counted by dynamic itemset counting. The corpus is stored in a few
shards, which are scanned in a cycle. Words are counted from the first scan on.
A longer phrase joins the scans as soon as the two phrases one word shorter
inside it have reached the threshold, and leaves after one full cycle, so its
count is complete. Several lengths are thus counted in the same scan.

Which phrases have reached the threshold, and in which scan, is passed to the
tasks as a table of fixed size, indexed by hash. Phrases that share an entry are
at worst counted without need; no count depends on it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.bytetext import ByteText, mix
from tarn.session import work_dir

LONGEST = 5
SHARDS = 4
# One byte for each entry: the scan after which its phrase had reached the threshold.
SLOTS = 1 << 24
NEVER = 255
_CHUNK = 1 << 20
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANKS = _BREAKS.copy()
_BLANKS[[0x20, 0x09]] = True


def tidy(data: np.ndarray) -> np.ndarray:
    """Text with A-Z in lower case, one space between the words of a piece and
    one line break after each piece. ``data`` ends with a line break."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    blank = _BLANKS[data]
    after = np.flatnonzero(blank & ~np.append(True, blank[:-1]))  # the byte after each word
    if not len(after):
        return data[:0]
    runs = np.add.reduceat(_BREAKS[data].astype(np.int64), after)
    data[after] = np.where(runs > 0, 10, 32)
    blank[after] = False
    return data[~blank]


def _cut(data: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Parts of about ``most`` bytes that end with a piece."""
    ends = np.flatnonzero(data == 10) + 1
    first = 0
    while first < len(data):
        nth = max(np.searchsorted(ends, first + most, side="right") - 1, np.searchsorted(ends, first, side="right"))
        yield data[first:ends[nth]]
        first = int(ends[nth])


def tidy_texts(docs: DataFrame, shards: int) -> DataFrame:
    """(lang, text, words, shard): the texts of each language, joined to about one megabyte."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, sizes, count = {}, {}, 0

        def rows(lang: str) -> pa.RecordBatch:
            nonlocal count
            text = tidy(np.frombuffer(b"\n".join([*waiting.pop(lang), b""]), np.uint8))
            parts = list(_cut(text, _CHUNK))
            words = [int(np.count_nonzero((part == 32) | (part == 10))) for part in parts]
            shard = [(count + k) % shards for k in range(len(parts))]
            count += len(parts)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(parts), pa.string()), pa.array([p.tobytes() for p in parts], pa.binary()),
                 pa.array(words, pa.int64()), pa.array(shard, pa.int32())], names=["lang", "text", "words", "shard"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                text = text.as_py() or b""
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                if sizes[lang] >= _CHUNK:
                    sizes[lang] = 0
                    yield rows(lang)
        for lang in list(waiting):
            yield rows(lang)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        work, "lang string, text binary, words long, shard int")


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches ``data[start:end]`` as texts."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at]))


def phrases(lang: str, data: np.ndarray, reached: np.ndarray, scan: int, shards: int) -> Iterator[tuple]:
    """Phrases of one tidy text that are counted in this scan, for each length:
    (words, first start, last end, scan of their start, entry, count)."""
    end = np.flatnonzero((data == 32) | (data == 10))
    start = np.concatenate([[0], end[:-1] + 1])
    last = data[end] == 10  # the last word of a piece
    letters = np.ones(len(data), bool)
    letters[end] = False
    offsets = np.concatenate([[0], end - np.arange(len(end))])
    words = pa.LargeStringArray.from_buffers(len(end), pa.py_buffer(offsets), pa.py_buffer(data[letters])).dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64)
    hashed = ByteText(data, np.array([0, len(data)])).hashes(start, end)
    seed = np.frombuffer(lang.encode(), np.uint8)
    first_hash = mix(hashed ^ ByteText(seed, np.array([0, len(seed)])).hashes(np.array([0]), np.array([len(seed)]))[0])

    at, code, mixed = np.arange(len(end)), word, first_hash
    began = np.zeros(len(end), np.int64)
    for size in range(1, LONGEST + 1):
        if size > 1:
            # Both shorter phrases must exist here and have reached the threshold.
            known = np.full(len(end) + 1, NEVER, np.int64)
            # An entry may be older than the phrase's own parts, if another phrase shares it.
            known[at] = np.maximum(reached[(mixed % np.uint64(len(reached))).astype(np.int64)], began - 1)
            pair = np.maximum(known[at], known[at + 1])
            keep = (pair < NEVER) & ~last[at + size - 2]
            at, code, mixed, began = at[keep], code[keep], mixed[keep], pair[keep] + 1
            if not len(at):
                return
            code = code * len(words.dictionary) + word[at + size - 1]
            mixed = mix(mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[at + size - 1])
        code, distinct = pd.factorize(code)
        counts = np.bincount(code)
        first = np.zeros(len(distinct), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        now = first[began[first] + shards > scan]
        yield (size, start[at[now]], end[at[now] + size - 1], began[now],
               (mixed[now] % np.uint64(len(reached))).astype(np.int64), counts[code[now]])


def phrase_counts(docs: DataFrame, threshold: int, shards: int = SHARDS, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """How often does each phrase of up to five words occur in its language?

    Returns (lang, phrase, size, count) of all phrases that occur at least
    ``threshold`` times, and (lang, n), the number of words of each language."""
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    tidy_texts(docs, shards).write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text binary, words long, shard int").parquet(f"{folder}/texts")
    counted = "lang string, phrase string, size int, began int, slot long, count long"
    reached, scan, latest = np.full(slots, NEVER, np.uint8), 0, -1
    while scan <= latest + shards:
        table = spark.sparkContext.broadcast(pa.compress(reached.tobytes(), "lz4", asbytes=True))

        def count(batches: Iterator[pa.RecordBatch], scan: int = scan, table=table) -> Iterator[pa.RecordBatch]:
            known = np.frombuffer(pa.decompress(table.value, slots, "lz4", asbytes=True), np.uint8)
            for batch in batches:
                for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    for size, start, end, began, slot, count in phrases(lang, data, known, scan, shards):
                        n = len(start)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(n, lang, object), pa.string()), _slices(data, start, end).cast(pa.string()),
                             pa.array(np.full(n, size, np.int32)), pa.array(began.astype(np.int32)), pa.array(slot),
                             pa.array(count.astype(np.int64))], names=["lang", "phrase", "size", "began", "slot", "count"])

        found = texts.where(F.col("shard") == scan % shards).select("lang", "text").mapInArrow(count, counted)
        found = found.withColumn("before", F.lit(0).cast("long"))
        if scan:
            unfinished = spark.read.parquet(f"{folder}/counts/scan={scan - 1}").where(F.col("began") + shards > scan)
            found = found.unionByName(unfinished.withColumn("before", F.col("count")))
        ends = F.col("began") + shards - 1 == scan
        (found.groupBy("lang", "phrase").agg(*(F.first(c).alias(c) for c in ("size", "began", "slot")),
                                             F.sum("count").alias("count"), F.sum("before").alias("before"))
         .where(~ends | (F.col("count") >= threshold)).write.parquet(f"{folder}/counts/scan={scan}"))
        now = spark.read.parquet(f"{folder}/counts/scan={scan}").where(
            (F.col("size") < LONGEST) & (F.col("count") >= threshold) & (F.col("before") < threshold))
        entries = now.select(F.col("slot").cast("int")).distinct().toPandas()["slot"].to_numpy()
        table.destroy()
        entries = entries[reached[entries] == NEVER]
        if len(entries):
            reached = reached.copy()
            reached[entries] = scan
            latest = scan
        scan += 1
    whole = spark.read.parquet(f"{folder}/counts").where(F.col("began") + shards - 1 == F.col("scan"))
    return (whole.select("lang", "phrase", "size", "count"),
            texts.groupBy("lang").agg(F.sum("words").alias("n")))


def collocations(docs: DataFrame, threshold: int = 100, top: int = 2000, share: int = 100) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by score.

    ``docs`` has the columns text and lang; a NULL language is ``und``, a NULL
    text is empty, and repeated rows count each time. Pieces end at ``.,;:!?``
    and line breaks, words at spaces and tabs, and A-Z counts as a-z. Phrases
    that occur fewer than ``threshold`` times are left out.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and
    ``r`` times. Its score is floor(1000 * a * n / (l * r)) at the cut where that
    is lowest, ``n`` being the number of words of its language. A phrase is left
    out where a longer one around it occurs at least ``share`` percent as often.
    Ties go to the more frequent phrase, then by the phrase's bytes. Returns lang,
    rank, phrase, a, l, r, n and score; an empty table gives no row."""
    counts, totals = phrase_counts(docs, threshold)
    whole = counts.withColumnRenamed("count", "a")
    candidates = whole.where("size > 1")

    head = F.expr("substring_index(phrase, ' ', size - 1)")
    tail = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    around = (candidates.where("size > 2").select("lang", "a", F.explode(F.array(head, tail)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = candidates.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).drop("longer")

    cuts = (kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r", "n")}
    score = F.call_function("div", 1000 * exact["a"] * exact["n"], exact["l"] * exact["r"])
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
