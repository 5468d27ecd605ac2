"""Spelling variants: words that are one letter away from a far more frequent one.

Two words that differ by one letter agree in all but one of their three
sections. Words are therefore brought together by the two sections that must
agree, and only the letters of the third are compared. That is done with an
index of bit sets: for each position and letter, the set of words with that
letter there. Each query word walks through its letters once. It keeps the
words that agree so far and those that differed once, as sets of 64 words to a
machine word, and shifts the position after an extra or missing letter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.session import work_dir

SECTIONS = 3
# More words than this with the same two sections are compared in parts.
_MOST = 1 << 15
_ROWS, _PAIRS = 1 << 16, 1 << 19
_ONE = np.uint64(1)


def words_of(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """(doc_id, word): every run of Latin letters with at least ``shortest``
    letters, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(r"([A-Za-zÀ-ÿ]{%d,})" % shortest), F.lit(1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _bits(first: np.ndarray, end: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Bits of the rows ``first:end`` in the cell of rows ``64 * cell`` and up."""
    low = np.clip(first - 64 * cell, 0, 64).astype(np.uint64)
    high = np.clip(end - 64 * cell, 0, 64).astype(np.uint64)
    up_to = lambda n: np.where(n == 64, ~np.uint64(0), (_ONE << (n % np.uint64(64))) - _ONE)
    return up_to(high) & ~up_to(low)


def near_rows(group: np.ndarray, letters: list[str], size: np.ndarray, long: np.ndarray, ends: np.ndarray,
              member: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows are one letter away from others of their group?

    Rows are sorted by group, members first. ``letters`` holds the open section
    and one letter more, ``size`` the section's length in the group's
    shorter words, ``long`` marks the longer ones, and ``ends`` sections at the
    end of a word. Returns (row, number of near members, first near member)."""
    n, width = len(group), int(size.max()) + 1
    chars = np.array(letters, f"U{width}").view(np.uint32).reshape(n, width)
    alphabet, code = np.unique(chars, return_inverse=True)
    code = code.reshape(n, width)
    place, bit = np.arange(n) // 64, _ONE << (np.arange(n) % 64).astype(np.uint64)
    index = np.zeros((width, place[-1] + 1, len(alphabet)), np.uint64)
    for k in range(width):
        np.bitwise_or.at(index[k], (place[member], code[member, k]), bit[member])
    longer = np.zeros(place[-1] + 1, np.uint64)
    np.bitwise_or.at(longer, place[member & long], bit[member & long])

    head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    first = np.repeat(head, np.diff(np.append(head, n)))
    last = first + np.repeat(np.add.reduceat(member.astype(np.int64), head), np.diff(np.append(head, n)))
    asks = np.flatnonzero(query & (last > first))
    cells = (last[asks] - 1) // 64 - first[asks] // 64 + 1
    upto, out = np.cumsum(cells), []
    start = 0
    while start < len(asks):
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + _PAIRS, side="right")))
        own, many = asks[start:stop], cells[start:stop]
        row = np.repeat(own, many)
        cell = np.repeat(first[own] // 64 - np.cumsum(many) + many, many) + np.arange(len(row))
        same = _bits(first[row], last[row], cell)
        replaced, extra, missing = (np.zeros(len(row), np.uint64) for _ in range(3))
        has = lambda k, letter: index[k, cell, letter]
        for k in range(width):
            letter = code[row, k]
            inside = k < size[row]
            hit = has(k, letter)
            differs = same & ~hit
            # A difference right after the section belongs to the next one, if there is one.
            missing = np.where(inside | (long[row] & (k == size[row])),
                               (missing & (has(k - 1, letter) if k else 0)) | np.where(inside | ends[row], differs, 0), missing)
            replaced = np.where(inside, (replaced & hit) | differs, replaced)
            beyond = has(k + 1, letter) if k + 1 < width else np.uint64(0)
            extra = np.where(inside, (extra | differs) & beyond, np.where(ends[row] & (k == size[row]), extra | same, extra))
            same = np.where(inside, same & hit, same)
        long_set = longer[cell]
        near = np.where(long[row], missing & ~long_set, (replaced & ~long_set) | (extra & long_set))
        near &= _bits(first[row], last[row], cell)
        some = np.flatnonzero(near)
        who, at = np.unique(row[some], return_index=True)
        lowest = near[some[at]]
        best = 64 * cell[some[at]] + np.bitwise_count((lowest & (~lowest + _ONE)) - _ONE)
        count = np.add.reduceat(np.bitwise_count(near[some]).astype(np.int64), at) if len(at) else at
        out.append((who, count, best.astype(np.int64)))
        start = stop
    return tuple(np.concatenate(column) for column in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group, from rows sorted by group."""
    def found(table: pa.Table) -> pa.RecordBatch:
        column = lambda name: table.column(name).to_numpy()
        group = table.column("group").combine_chunks().dictionary_encode().indices.to_numpy()
        row, count, best = near_rows(group, table.column("letters").to_pylist(), column("size"), column("long"),
                                     column("ends"), column("member"), column("query"))
        word, n = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        return pa.RecordBatch.from_arrays([word.take(pa.array(row)), pa.array(count), word.take(pa.array(best)),
                                           n.take(pa.array(best))], names=["word", "n_near", "near", "near_n"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= _ROWS:
            table = pa.Table.from_batches(waiting)
            other = pc.not_equal(table.column("group"), table.column("group")[-1]).to_numpy()
            cut = int(np.count_nonzero(other))
            if cut:
                yield found(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
    if waiting and sum(map(len, waiting)):
        yield found(pa.Table.from_batches(waiting))


def near_words(words: DataFrame, most: int = _MOST) -> DataFrame:
    """(word, n_near, near, near_n): how many of the distinct ``words`` (word, n)
    differ from each by one letter, and the most frequent of them."""
    # A word meets those of its own length and those one letter shorter or longer.
    size = F.length("word")
    base = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("over")).withColumn("base", size - F.col("over"))
    cut = lambda k: (F.col("base") * k / SECTIONS).cast("int")
    rows = (base.withColumn("section", F.explode(F.lit(list(range(SECTIONS)))))
            .withColumns({"from": cut(F.col("section")), "to": cut(F.col("section") + 1)})
            .select("word", "n", (F.col("over") == 1).alias("long"), (F.col("to") - F.col("from")).alias("size"),
                    (F.col("to") == F.col("base")).alias("ends"),
                    F.expr("substring(word, from + 1, to - from + 1)").alias("letters"),
                    F.expr("concat_ws(' ', base, section, substring(word, 1, from), substring(word, to + over + 1))").alias("group")))
    # Very large groups are compared part by part: one part is searched, another asks.
    large = (rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > most)
             .select("group", F.ceil(F.col("rows") / most).cast("int").alias("parts")))
    split = (rows.join(large, "group", "left").fillna(1, ["parts"])
             .withColumn("own", F.pmod(F.hash("word"), F.col("parts")))
             .withColumn("part", F.explode(F.expr("""flatten(transform(sequence(0, parts - 1), other -> if(other = own,
                 array(named_struct('searched', own, 'asks', own, 'member', true, 'query', true)),
                 array(named_struct('searched', own, 'asks', other, 'member', true, 'query', false),
                       named_struct('searched', other, 'asks', own, 'member', false, 'query', true)))))""")))
             .withColumn("group", F.concat_ws(" ", "group", "part.searched", "part.asks"))
             .select("group", "letters", "size", "long", "ends", "part.member", "part.query", "word", "n"))
    return (split.repartition("group").sortWithinPartitions("group", F.desc("member"), F.desc("n"), "word")
            .mapInArrow(_near, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n")))


def spelling_variants(found: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group spellings under the form that is most likely meant.

    ``found`` has one row for each occurrence of a ``word``; NULL and words
    shorter than ``shortest`` or rarer than ``least`` are left out, and so are
    other columns. Two words are near if one inserted, deleted or replaced code
    point turns one into the other. A word's ``form`` is its most frequent near
    word (ties: the smallest), if that is at least ``ratio`` times as frequent,
    else NULL. ``root`` is where the chain of forms ends, the word itself without
    one. Returns word, form, root, n, n_near and form_n."""
    spark = found.sparkSession
    folder = work_dir(spark, "spelling")

    def stored(frame: DataFrame, step: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    words = stored(found.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= least), "words")
    formed = F.col("near_n") >= ratio * F.col("n")
    words = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near_n")).alias("form_n")), "forms")

    # Each round doubles the length of the chain that a link spans.
    links, step, moved = words.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0, True
    while moved:
        step += 1
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{step}")
        moved = not links.where("moved").isEmpty()
    return words.join(links.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
