"""Packing of tokenized documents into sequences of fixed length.

Documents are dealt into random groups of bounded size, and each group is
packed by itself with first-fit decreasing: pieces go, longest first, into the
first sequence with room. A tournament tree over the sequences' free room
finds that sequence in logarithmic time. Only lengths and checksums are
shuffled, unless the token ids are asked for."""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarn.llm.bytetext import pieces

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file (base64 token, rank per line).
    Tokens that the JSON file of the same name adds to the vocabulary, if there
    is one, are its special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added, beside = {}, os.path.splitext(path)[0] + ".json"
    if os.path.exists(beside):
        with open(beside, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def encoder(path: str) -> Callable[[str], list[int]]:
    """Text to token ids. The split pattern gives up on runs of about a million
    blanks; the slower tokenizer of the JSON file reads such texts to the same ids."""
    fast = functools.partial(tokenizer(path).encode, allowed_special="all")

    def encode(text: str) -> list[int]:
        try:
            return fast(text)
        except ValueError:
            whole = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
            return whole.encode(text, add_special_tokens=False).ids
    return encode


class FreeRoom:
    """Tournament tree: each node holds the most room of any bin below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin with room: (bin, offset from its end)."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        before, chosen = room[node], node - self.leaves
        room[node] = before - size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
        return chosen, before


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; items of equal size keep their order."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree = FreeRoom(len(sizes), capacity)
    for k in np.argsort(-sizes, kind="stable"):
        bins[k], before = tree.place(int(sizes[k]))
        offsets[k] = capacity - before
    return bins, offsets


def tokenized(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` token ids: whole ones first, then the rest."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, text in pieces(batch.column("text")):
                rows, data = [], text.data.tobytes()
                for k in range(len(text)):
                    own = data[text.offsets[k]:text.offsets[k + 1]].decode("utf-8", "replace")
                    tokens = np.array([*encode(own), end_id], "<u4")
                    for start in range(0, len(tokens), capacity):
                        part = tokens[start:start + capacity].tobytes()
                        row = (ids[first + k], start, len(part) // 4, zlib.crc32(part), len(tokens))
                        rows.append((*row, part) if with_ids else row)
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:5]), *(pa.array(c, pa.binary()) for c in columns[5:])],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(columns)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, _PIECE + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1,
                   group_size: int = 20_000, with_ids: bool = False) -> DataFrame:
    """Pack every document's token ids, each followed by ``end_id``.

    ``vocabulary`` is the rank file, with the JSON file beside it. The name of a special token in a text
    becomes that token. Returns one row per piece: doc_id, start
    (ids of the document before it), length, ids_crc32 (of little-endian
    unsigned 32-bit ids), doc_tokens, with ``with_ids`` also ids in that form,
    then sequence_id and offset in the sequence. NULL is an empty text, which
    is its end id alone. Repeated rows are packed as often as they occur;
    other columns are ignored. Groups hold about ``group_size`` documents."""
    groups = max(1, -(-docs.count() // group_size))
    parts = tokenized(docs, vocabulary, capacity, end_id, with_ids)

    def pack(table: pa.Table) -> pa.Table:
        order = np.lexsort((table.column("start").to_numpy(), table.column("doc_id").fill_null(-1).to_numpy()))
        table = table.take(pa.array(order))
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), capacity)
        group = table.column("group")[0].as_py()
        return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(bins + (group << 32)))
                .append_column("offset", pa.array(offsets)))

    return (parts.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(groups)).cast("long"))
            .groupBy("group").applyInArrow(pack, _PIECE + ", ids binary" * with_ids + ", sequence_id long, offset long"))
