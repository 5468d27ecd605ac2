r"""Chat transcripts as token sequences that hold shared turns once.

Conversations are sorted by their turns, so those with the same first turns are
neighbours, as in a depth-first walk through their prefix tree. Each one adds
only the turns that the one before it lacks. Its position ids go on from the
turns it shares, and a list of intervals names the earlier tokens of the
sequence that its own may attend to.

A turn is ``<turn role>text</turn>`` and a line break. ``\`` in a text becomes
``\\`` and ``</turn>`` becomes ``<\/turn>``, so no text can end its own turn."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.packing import tokenizer

END = "</turn>\n"
# Longer texts are encoded part by part.
_PART = 100_000
_SPANS = "array<struct<from: long, to: long>>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def header(role: str) -> str:
    return f"<turn {quote(role)}>"


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    turns = (turn.split(">", 1) for turn in formatted.split(END)[:-1])
    return [(unquote(head.removeprefix("<turn ")), unescape(text)) for head, text in turns]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Adjacent intervals as one."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and out[-1][1] == start:
            out[-1] = (out[-1][0], end)
        elif start < end:
            out.append((start, end))
    return out


def format_conversations(rows: DataFrame, vocabulary: str, trained: Sequence[str] = ("assistant",),
                         most: int = 1 << 22) -> DataFrame:
    """Token sequences of all conversations, one row for what each one adds.

    ``rows`` has one turn each: conv_id, turn, role and text. Turns are ordered by
    turn, then role and text; repeated rows are turns of their own, a NULL role or
    text is empty, and other columns are ignored. ``vocabulary`` is a rank file.

    Returns conv_id, sequence_id, start (of the row's own tokens there), ids
    (little-endian unsigned 32-bit), position (id of the first own token; the
    others count on), visible (intervals of the sequence that hold the turns
    before) and loss (intervals of the sequence with texts of the ``trained``
    roles, own tokens only). A sequence ends after ``most`` tokens or with a task's
    rows; the next one starts with whole conversations. A task holds one
    conversation at a time, besides its input batch."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = (whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"), path.alias("path"))
               .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").drop("path"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(vocabulary).encode_ordinary
        tokens = lambda text: [i for k in range(0, len(text), _PART) for i in encode(text[k:k + _PART])]
        sequence, size = TaskContext.get().partitionId() << 32, 0
        before: list[tuple[str, str]] = []  # turns of the last conversation
        places: list[tuple[int, int]] = []  # and where they are in the sequence
        for batch in batches:
            out = []
            for conv, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                if size >= most:
                    sequence, size, before = sequence + 1, 0, []
                shared = next((k for k, pair in enumerate(zip(before, turns)) if pair[0] != pair[1]), min(len(before), len(turns)))
                places, start, own, loss = places[:shared], size, [], []
                for role, text in turns[shared:]:
                    head, body, end = tokens(header(role)), tokens(escape(text)), tokens(END)
                    if role in trained:
                        loss.append((size + len(head), size + len(head) + len(body)))
                    own += head + body + end
                    places.append((size, start + len(own)))
                    size = start + len(own)
                position = sum(b - a for a, b in places[:shared])
                out.append((conv, sequence, start, np.array(own, "<u4").tobytes(), position, _joined(places[:shared]), loss))
                before = turns
            yield _batch(out, _COLUMNS)

    return ordered.mapInArrow(work, f"conv_id long, sequence_id long, start long, ids binary, position long, visible {_SPANS}, loss {_SPANS}")


_span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
_COLUMNS = {"conv_id": pa.int64(), "sequence_id": pa.int64(), "start": pa.int64(), "ids": pa.binary(), "position": pa.int64(),
            "visible": _span, "loss": _span}
_READ = {"conv_id": pa.int64(), "formatted": pa.string(), "trained": pa.list_(pa.string()),
         "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows as a batch; pairs become structs."""
    def cell(value):
        return [dict(zip((f.name for f in kind.value_type), x)) if isinstance(x, tuple) else x for x in value]
    arrays = []
    for k, kind in enumerate(columns.values()):
        values = [row[k] for row in rows]
        arrays.append(pa.array([cell(v) for v in values] if pa.types.is_list(kind) else values, kind))
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def in_order(sequences: DataFrame) -> DataFrame:
    """Stored rows in the order in which they were made."""
    return sequences.repartition("sequence_id").sortWithinPartitions("sequence_id", "start", F.length("ids"))


def read_conversations(sequences: DataFrame, vocabulary: str) -> DataFrame:
    """Conversations from their tokens: conv_id, formatted (the whole transcript),
    trained (each text under the loss mask) and turns (role, text).

    ``sequences`` is what ``format_conversations`` returned, in that order; rows
    read back from a table go through ``in_order`` first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer(vocabulary).decode_bytes
        held: list[tuple[int, np.ndarray]] = []  # (start, ids) of what the current conversation sees
        marks: list[tuple[int, int]] = []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                seen = [(s["from"], s["to"]) for s in row["visible"]]
                # What is visible begins like the last conversation, so only its end is cut.
                kept, left = [], sum(b - a for a, b in seen)
                for start, ids in held:
                    if left:
                        kept.append((start, ids[:left]))
                        left -= len(kept[-1][1])
                marks = [m for m in marks if any(a <= m[0] and m[1] <= b for a, b in seen)]
                held = [*kept, (row["start"], np.frombuffer(row["ids"], "<u4"))]
                marks += [(s["from"], s["to"]) for s in row["loss"]]
                formatted = decode(np.concatenate([ids for _, ids in held]).tolist()).decode()
                trained = [unescape(decode(ids[a - start:b - start].tolist()).decode()) for a, b in marks
                           for start, ids in held if start <= a and b <= start + len(ids)]
                out.append((row["conv_id"], formatted, trained, parse(formatted)))
            yield _batch(out, _READ)

    return sequences.mapInArrow(work, "conv_id long, formatted string, trained array<string>, turns array<struct<role: string, text: string>>")


def round_trips(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of what a reader gets back from the sequences: conv_id, n_turns,
    turns_sha256 (role and text of each turn, a line break after each),
    loss_chars and loss_sha256 (all text under the loss mask, joined) and
    formatted_chars (code points of the transcript)."""
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read_conversations(format_conversations(rows, vocabulary), vocabulary).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
