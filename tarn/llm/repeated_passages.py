"""Removal of passages that earlier documents hold too, by prefix doubling.

A suffix array finds repeats by sorting all text positions. Prefix doubling
builds it from ranks of short strings, then of strings that reach further, and
a position leaves as soon as its rank is unique. Here Spark sorts the (rank,
position) pairs, and four choices keep the sort a small multiple of the text:

* Positions are sampled by content. Of every ``length`` bytes, the position
  whose short string has the smallest hash stands for the whole. Equal strings
  choose equal positions, so no repeat is missed, and about one byte in
  sixteen is sorted.
* A sampled position stands for a run of up to 32 string starts. If all text of
  a run equals that of an earlier document, the run is settled at once. Only
  where texts differ is it split, and ranked again by what the strings of each
  part have in common: for a length of 50, ranks reach 19, 43 and 50 bytes.
* Copies of a whole text are found by its hash, and only the first is searched.
* Within a piece of a batch, only the earliest holder of a rank is sorted
  against the others; the rest are settled already. A passage copied into a
  third of all documents reaches the sort once per piece."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tarn.llm.bytetext import ByteText, mix, pieces, signed

# A run of string starts in one text: first start, number of starts, distance
# from the first start to the sampled position, and a mark once it is settled.
_START, _COUNT, _AHEAD = 34, 6, 1
# What differs between neighbouring rows stands together, which compresses best.
_ROW = "doc_id long, apart long, rank long, part long, run long"
_INDEX = np.uint64((1 << 28) - 1)
_ALL = -1  # instead of a run: every string of the text
# Ranks that a later round looks behind keep 48 bits, to shuffle less.
_RANK = np.uint64((1 << 64) - (1 << 16))


def _width(length: int) -> int:
    """String starts that one sampled position can stand for."""
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    return min(32, 1 << int(np.log2(2 * length / 3)))


def _packed(start: np.ndarray, count: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    return start << _START | count << _COUNT | ahead << _AHEAD


def _unpacked(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return run >> _START, run >> _COUNT & int(_INDEX), run >> _AHEAD & 31


def sampled_runs(text: ByteText, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank, text index and run of each sampled position, in text order."""
    width, n = _width(length), len(text.data)
    short = length + 1 - width
    if n < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2
    if n > int(_INDEX):
        raise ValueError("a text is longer than 256 MB")
    at = np.arange(n - short + 1)
    rank = text.hashes(at, at + short)
    least = (rank & ~_INDEX) | at.astype(np.uint64)
    step = 1
    while step < width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    end = np.repeat(text.offsets[1:], np.diff(text.offsets))
    start = np.flatnonzero(np.arange(n - length + 1) + length <= end[:n - length + 1])
    chosen = (least[start] & _INDEX).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])[:len(chosen)])
    doc, count = text.text_of(start[first]), np.diff(np.append(first, len(chosen)))
    return rank[chosen[first]], doc, _packed(start[first] - text.offsets[doc], count, chosen[first] - start[first])


def _rows(rank: np.ndarray, part: np.ndarray, doc_id: np.ndarray, run: np.ndarray, settle: bool) -> pa.RecordBatch:
    """Rows for the next sort. Of equal (rank, part), those after the smallest
    doc_id are marked and keep apart from the sort. Unless a mark is to
    ``settle`` a run, the smallest is marked as well, since it is shared."""
    key = mix(rank * np.uint64(3) + part)
    order = np.lexsort((doc_id, key))
    new = np.append(True, key[order][1:] != key[order][:-1])[:len(order)]
    group = np.cumsum(new) - 1
    smallest = doc_id[order][np.flatnonzero(new)]
    later = np.zeros(len(order), bool)
    later[order] = doc_id[order] > smallest[group]
    known = later
    if not settle:
        shared = np.bincount(group, weights=later[order], minlength=len(smallest)) > 0
        known = np.zeros(len(order), bool)
        known[order] = shared[group]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id), pa.array(doc_id, mask=~later), pa.array(signed(rank)), pa.array(signed(part)),
         pa.array(run | known)], names=["doc_id", "apart", "rank", "part", "run"])


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with the text compressed, since every round reads it from
    one shuffle."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        data = [pack(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary()), batch.column("row")],
                                         names=["doc_id", "text", "row"])


def _texts(batch: pa.RecordBatch, step: int = 256) -> Iterator[tuple[int, ByteText]]:
    """The texts of a batch in pieces, read a few rows at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for at in range(0, len(batch), step):
        data = [unpack(text) for text in batch.column("text").slice(at, step).to_pylist()]
        yield from ((at + first, text) for first, text in pieces(pa.array(data, pa.large_binary())))


def _first_round(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ranks of all sampled positions. To keep these many rows small, a run is
    given by its place in the text's list of runs."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, text in _texts(batch):
                rank, doc, _ = sampled_runs(text, length)
                nth = np.arange(len(doc)) - np.searchsorted(doc, doc)
                yield _rows(rank & _RANK, np.zeros_like(rank), ids[first + doc], nth << 1, False)
    return work


def _found(batch: pa.RecordBatch, first: int, text: ByteText) -> tuple[np.ndarray, np.ndarray]:
    """The collected runs of some rows, in text order: text index, run."""
    lists = batch.column("found").slice(first, len(text))
    doc = np.repeat(np.arange(len(text)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    run = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.lexsort((run, doc))
    return doc[order], run[order]


def _joined(doc: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Settled runs, with those that follow on each other made one."""
    start, count, _ = _unpacked(run)
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + count[:-1]))[:len(doc)]
    first = np.flatnonzero(new)
    total = np.add.reduceat(count, first) if len(first) else count
    return doc[first], _packed(start[first], total, 0 * total) | 1


def _later_round(length: int, block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Split open runs by blocks of distances to the sampled position, and rank
    each part by the text that all strings of its block share. Settled runs
    pass through."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, text in _texts(batch):
                doc, run = _found(batch, first, text)
                if block == _width(length):
                    _, owner, runs = sampled_runs(text, length)
                    run = runs[np.searchsorted(owner, doc) + (run >> 1)]
                done = (run & 1) == 1
                own, settled = _joined(doc[done], run[done])
                own, nothing = pa.array(ids[first + own]), pa.array(np.zeros_like(settled))
                yield pa.RecordBatch.from_arrays([own, own, pa.array(settled), nothing, pa.array(settled)],
                                                 names=["doc_id", "apart", "rank", "part", "run"])
                start, count, ahead = _unpacked(run[~done])
                last = ahead - count + 1
                parts = ahead // block - last // block + 1
                nth = np.repeat(ahead // block, parts) - (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
                doc, at, most, least = (np.repeat(x, parts) for x in (doc[~done], start + ahead, ahead, last))
                most, least = np.minimum(most, nth * block + block - 1), np.maximum(least, nth * block)
                base = text.offsets[doc] + at
                core = text.hashes(base - nth * block, base - nth * block - block + 1 + length)
                part = text.hashes(base - most, base - least + length)
                rank = mix(core + nth.astype(np.uint64)) & _RANK
                if block == 1:  # nothing lies behind a single string
                    rank, part = part, np.zeros_like(part)
                yield _rows(rank, part, ids[first + doc],
                            _packed(at - most, most - least + 1, most), True)
    return work


def _cut(batches: Iterator[pa.RecordBatch], length: int, characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, text in _texts(batch):
            doc, run = _found(batch, first, text)
            start, count, _ = _unpacked(run)
            count = np.where(run == _ALL, np.diff(text.offsets)[doc] - length + 1, count)
            start = np.where(run == _ALL, 0, start)[count > 0]
            doc, count = doc[count > 0], count[count > 0]
            edge = np.zeros(len(text.data) + 1, np.int32)
            np.add.at(edge, text.offsets[doc] + start, 1)
            np.add.at(edge, text.offsets[doc] + start + count - 1 + length, -1)
            gone = np.cumsum(edge[:-1]) > 0
            if characters:
                character = np.cumsum(text.characters())
                gone = (np.bincount(character, weights=~gone) == 0)[character] if len(gone) else gone
            filled = text.offsets[:-1][text.offsets[:-1] < text.offsets[1:]]
            begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
            begins[filled] = gone[filled]
            removed = text.per_text(gone)
            left = np.concatenate([[0], np.cumsum(np.diff(text.offsets) - removed)]).astype(np.int64)
            kept = pa.Array.from_buffers(pa.large_binary(), len(text), [
                None, pa.py_buffer(left), pa.py_buffer(text.data[~gone].tobytes())])
            own = batch.slice(first, len(text))
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("row"), pa.array(np.diff(text.offsets)), pa.array(removed),
                 pa.array(text.per_text(begins)), kept.cast(pa.binary())],
                names=["doc_id", "row", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 50, characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts
    in a document with a smaller doc_id.

    Texts are UTF-8 bytes; matches may overlap and never cross documents, and
    strings are judged on the input. Returns doc_id, the other columns as the
    struct ``row``, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept (the bytes left). A cut may leave part of a character; with
    ``characters``, one that is covered in part stays whole. NULL is an empty text.
    ``doc_id`` must be unique; repeated equal rows get equal results, and rows
    without doc_id are left out."""
    row = F.struct(*(c for c in docs.columns if c != "text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row.alias("row")).where(
        "doc_id is not null")
    packed = texts.mapInArrow(_compressed, StructType(
        [texts.schema["doc_id"], StructField("text", BinaryType()), texts.schema["row"]])).where("doc_id is not null")
    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))
    firsts = (texts.groupBy(F.xxhash64(whole), F.xxhash64(whole, F.lit(1)), F.octet_length(whole))
              .agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("first")))
    doc = F.col("doc_id")

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.collect_list("run").alias("found"))

    # Each sort keeps all rows of a rank together, except those settled before it.
    alike = Window.partitionBy("rank", "apart")
    same = Window.partitionBy("rank", "apart", "part")
    marked = F.col("run").bitwiseAND(F.lit(1)) == 1
    found = (packed.join(firsts, "doc_id").mapInArrow(_first_round(length), _ROW)
             .withColumn("shared", marked | (F.min(doc).over(alike) != F.max(doc).over(alike))).where("shared"))
    # The same text shuffle serves all joins, since they ask for the same columns.
    width = _width(length)
    for block in (width, width // 4, 1):
        found = (packed.join(gathered(found), "doc_id").mapInArrow(_later_round(length, block), _ROW)
                 .withColumn("differ", F.min("part").over(alike) != F.max("part").over(alike))
                 .withColumn("covered", marked | (F.min(doc).over(same) < doc)).where("covered or differ")
                 .withColumn("run", F.when(F.col("covered"), F.col("run").bitwiseOR(F.lit(1))).otherwise(F.col("run"))))
    counts = "n_bytes long, n_removed long, n_spans long, kept binary"
    runs = F.when(F.col("first").isNull(), F.array(F.lit(_ALL).cast("long"))).otherwise(F.col("found"))
    return packed.join(gathered(found), "doc_id", "left").join(firsts, "doc_id", "left").withColumn("found", runs).mapInArrow(
        lambda batches: _cut(batches, length, characters),
        StructType([*texts.select("doc_id", "row").schema.fields, *StructType.fromDDL(counts).fields]))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from the text, by whole characters.

    Same columns; an n_chars column follows the text. A text of which nothing
    is left stays as an empty one."""
    text = F.col("kept").cast("string")
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return remove_repeats(docs, length, characters=True).select(
        *(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
