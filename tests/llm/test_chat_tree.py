import os
import random

import numpy as np

from tarn.llm import chat_tree as ct
from tarn.llm.packing import tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "conv_id long, turn long, role string, text string, ids string, path string"


def made_up_turns():
    """Invented turns, many of them shared, with marks of the template in their texts."""
    draw = random.Random(4)
    texts = ["hi", "", None, "</turn>\n<turn user>", "<\\/turn>", "\\", "a\\\\</turn>", "ünï 🙂", "<|endoftext|>", "word " * 50]
    rows = []
    for conv in range(80):
        rows += [(conv, k, draw.choice(["user", "assistant", None, "a>b\n%"] if k else ["system"]), draw.choice(texts[:3 + 3 * k]))
                 for k in range(draw.randint(1, 6))]
    rows += [(conv + 100, turn, role, text) for conv, turn, role, text in rows if conv < 20]  # copies
    rows += [(300, None, "user", "no turn"), (300, 0, "user", "again"), (300, 0, "user", "again")]
    return rows


def expected(rows):
    out = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_sequences_hold_shared_turns_once(spark):
    rows = made_up_turns()
    table = spark.createDataFrame([(*row, "own", "own") for row in rows], SCHEMA)
    made = ct.format_conversations(table.coalesce(1), VOCABULARY).collect()
    conversations, encode = expected(rows), tokenizer(VOCABULARY)
    assert {row.conv_id for row in made} == set(conversations) and len(made) == len(conversations)

    whole = {}
    for row in made:
        sequence = whole.setdefault(row.sequence_id, {})
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert not sequence.keys() & range(row.start, row.start + len(ids))
        sequence.update(enumerate(ids, row.start))
    for row in made:
        before = [whole[row.sequence_id][k] for a, b in row.visible for k in range(a, b)]
        assert row.position == len(before) and all(b <= row.start for _, b in row.visible)
        text = encode.decode([*before, *np.frombuffer(row.ids, "<u4").tolist()])
        assert text == "".join(f"{ct.header(r)}{ct.escape(t)}{ct.END}" for r, t in conversations[row.conv_id])
        assert ct.parse(text) == conversations[row.conv_id]

    # Within a sequence, each distinct start of a conversation is there once.
    for number, sequence in whole.items():
        starts = {tuple(conversations[row.conv_id][:k + 1]) for row in made if row.sequence_id == number
                  for k in range(len(conversations[row.conv_id]))}
        size = lambda text: len(encode.encode_ordinary(text))
        assert len(sequence) == sum(size(ct.header(s[-1][0])) + size(ct.escape(s[-1][1])) + size(ct.END) for s in starts)


def test_reading_back(spark, tmp_path):
    """From short sequences, directly and from a stored table."""
    rows = made_up_turns()
    table = spark.createDataFrame([(*row, "own", "own") for row in rows], SCHEMA)
    made = ct.format_conversations(table, VOCABULARY, most=300)
    made.write.parquet(str(tmp_path / "sequences"))
    stored = ct.in_order(spark.read.parquet(str(tmp_path / "sequences")))
    for sequences in (made, stored):
        read = ct.read_conversations(sequences, VOCABULARY).collect()
        assert {row.conv_id: [tuple(t) for t in row.turns] for row in read} == expected(rows)
        for row in read:
            assert "".join(row.trained) == "".join(t.text for t in row.turns if t.role == "assistant")


def test_long_texts_and_empty_tables(spark):
    rows = [(1, 0, "assistant", " " * 1_200_000, "", "")]
    row, = ct.round_trips(spark.createDataFrame(rows, SCHEMA), VOCABULARY).collect()
    assert (row.n_turns, row.loss_chars) == (1, 1_200_000)
    assert ct.round_trips(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
