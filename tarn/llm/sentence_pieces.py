"""Subword pieces that know which bytes of the source they stand for.

A SentencePiece model first normalises a text: at each position the longest
prefix found in its compiled character map is replaced, and spaces become a
visible mark. Here that step also records, for every byte it writes, the source
byte it came from. The lengths of the encoded pieces then project each piece
to its span in the original text, whatever the normalisation changed."""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.bytetext import pieces

_SPACE = "▁".encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        size = {0: 0, 1: 8, 2: None, 5: 4}[key & 7]
        if size == 0:
            yield key >> 3, varint()
        else:
            size = varint() if size is None else size
            yield key >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """Replacement rules in a compiled map: a double-array trie of source
    strings, then the replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units, self.texts = array("I", compiled[4:4 + size]), compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest source string at ``at``."""
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, best = step(self.units[0]), None
        for k in range(at, len(text)):
            node ^= text[k]
            unit = self.units[node]
            if unit & 0x800000FF != text[k]:
                break
            node ^= step(unit)
            if unit & 256:
                best = self.units[node] & 0x7FFFFFFF, k + 1 - at
        if best is None:
            return None
        return self.texts[best[0]:self.texts.index(0, best[0])], best[1]


class Normaliser:
    """The normalisation that a model file states, with its alignment."""

    def __init__(self, model: bytes):
        rules = next((value for number, value in _fields(model) if number == 3), b"")
        spec = {2: b"", 3: 1, 4: 1, 5: 1} | dict(_fields(rules))
        self.map = CharacterMap(spec[2]) if spec[2] else None
        self.prefix, self.trim, self.mark = bool(spec[3]), bool(spec[4]), _SPACE if spec[5] else b" "

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the
        source position."""
        if not text:
            return b"", np.zeros(1, np.int64)
        if self.map is None and not self.trim:
            width = np.where(np.frombuffer(text, np.uint8) == 32, len(self.mark), 1)
            front = self.mark if self.prefix else b""
            source = np.concatenate([np.zeros(len(front), np.int64), np.repeat(np.arange(len(text)), width), [len(text)]])
            return front + text.replace(b" ", self.mark), source
        return self._mapped(text)

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        out, source, at, after_space, started = bytearray(), [], 0, self.trim, False
        while at < len(text):
            found = self.map.longest(text, at) if self.map else None
            if found is None:
                size = 1
                while at + size < len(text) and text[at + size] & 0xC0 == 0x80:
                    size += 1
                found = text[at:at + size], size
            new = found[0].lstrip(b" ") if after_space else found[0]
            if new and not started:
                started = True
                front = self.mark if self.prefix else b""
                out += front
                source += [at] * len(front)
            if new:
                marked = new.replace(b" ", self.mark)
                out += marked
                source += [at] * len(marked)
                after_space = self.trim and new.endswith(b" ")
            at += found[1]
        if not out:
            return b"", np.zeros(1, np.int64)
        while self.trim and out.endswith(self.mark):
            del out[-len(self.mark):]
            at = source[len(out)]
            del source[len(out):]
        return bytes(out), np.array([*source, at], np.int64)


class PieceEncoder:
    """A model file, ready to encode texts with source spans."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalise = Normaliser(self.model.serialized_model_proto())
        ids = range(self.model.get_piece_size())
        self.sizes = np.array([0 if self.model.is_control(i) else 1 if self.model.is_byte(i)
                               else len(self.model.id_to_piece(i).encode()) for i in ids])

    def encode(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids with an end id, and the first and last source byte of each piece."""
        ids = self.model.encode(text, add_eos=True)
        if self.model.unk_id() in ids:
            sizes = np.array([*(len(piece.encode()) for piece in self.model.encode(text, out_type=str)), 0])
        else:
            sizes = self.sizes[ids]
        _, source = self.normalise(text.encode())
        end = np.cumsum(sizes)
        return ids, source[end - sizes], source[end]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per worker."""
    return PieceEncoder(path)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    for first, text in pieces(batch.column("text")):
        data = text.data.tobytes()
        yield first, [data[a:b].decode("utf-8", "replace") for a, b in zip(text.offsets, text.offsets[1:])]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Every whole text as pieces: (doc_id, ids, starts, ends).

    ``starts`` and ``ends`` are byte offsets in the UTF-8 source; the end id
    has an empty span. NULL is an empty text, which is the end id alone. Rows
    keep their number and order in a partition; other columns are ignored."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _texts(batch):
                rows = [encoder(model).encode(text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     *(pa.array([row[k] for row in rows], pa.list_(pa.int32())) for k in range(3))],
                    names=["doc_id", "ids", "starts", "ends"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def round_trips(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every whole text, and return what tells them apart:
    doc_id, n_tokens, ids_sha256 (of the decimal ids, one space between),
    decoded_sha256, and aligned_bytes, the source bytes that pieces span.

    The digests are made where the ids are, so that no id is shuffled or kept.
    NULL is an empty text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sha = encoder(model), lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for first, texts in _texts(batch):
                rows = []
                for text in texts:
                    ids, start, end = own.encode(text)
                    rows.append((len(ids), sha(" ".join(map(str, ids))), sha(own.model.decode(ids)), int((end - start).sum())))
                columns = zip((pa.int64(), pa.string(), pa.string(), pa.int64()), zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *(pa.array(c, t) for t, c in columns)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "aligned_bytes"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, aligned_bytes long")
