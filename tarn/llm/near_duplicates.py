"""Near-duplicate documents by ProbMinHash over word shingles.

Every distinct five-word shingle of a text sends arrivals at exponential
intervals, the faster the larger its weight, each to a random register. A
register keeps the shingle that arrives first, and a shingle stops once its
next arrival is later than all of the text's registers. Equal registers
estimate the probability Jaccard similarity of two texts. All weights are 1
here, which makes it the similarity of the sets. Bands of registers
propose pairs, the texts themselves confirm them, and confirmed links join
documents into classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.bytetext import ByteText, mix, pieces, signed, whole, windows, within
from tarn.session import work_dir

SHINGLE = 5
# A pair at similarity 0.8 shares no band with probability (1 - 0.8^7)^32 = 0.0006.
BANDS, ROWS = 32, 7
# In bands with more documents than FEW, pairs are found by their rare shingles.
FEW = 16


def shingles(text: ByteText, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of each run of ``size`` words, ASCII letters in
    lower case. A text of fewer words is one shingle, also with no word."""
    lower = text.data.copy()
    lower[(lower >= 65) & (lower <= 90)] += 32
    text = ByteText(lower, text.offsets)
    start, end, doc = text.words()
    gram, first = windows(text.hashes(start, end), doc, size)
    left = np.searchsorted(doc, np.arange(len(text) + 1))
    short = np.flatnonzero(np.diff(left) < size)
    some = short[left[short] < left[short + 1]]
    rest = np.zeros(len(text), np.uint64)
    rest[some] = text.hashes(start[left[some]], end[left[some + 1] - 1])
    return np.concatenate([gram, rest[short]]), np.concatenate([doc[first], short])


def signatures(item: np.ndarray, weight: np.ndarray, doc: np.ndarray, n: int, registers: int) -> np.ndarray:
    """ProbMinHash of ``n`` weighted sets, as an array (n, registers) of items.

    ``item``, ``weight`` and ``doc`` list each set's distinct items. All items
    advance together, by ever longer blocks of arrivals."""
    earliest = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    time, drawn, block = np.zeros(len(item)), 0, 1
    while len(item):
        draw = mix(item[:, None] + np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        gap = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight[:, None]
        arrival = time[:, None] + np.cumsum(gap, axis=1)
        register = (mix(draw) % np.uint64(registers)).astype(np.int64) + doc[:, None] * registers
        own = np.broadcast_to(item[:, None], arrival.shape)
        early = arrival < earliest[register]
        at, when, who = register[early], arrival[early], own[early]
        np.minimum.at(earliest, at, when)
        first = earliest[at] == when
        winner[at[first]] = who[first]
        sets = np.flatnonzero(np.bincount(doc, minlength=n))
        latest = np.zeros(n)
        latest[sets] = earliest.reshape(n, registers)[sets].max(axis=1)
        time = arrival[:, -1]
        alive = time < latest[doc]
        item, weight, doc, time = item[alive], weight[alive], doc[alive], time[alive]
        drawn, block = drawn + block, min(2 * block, 64)
    return winner.reshape(n, registers)


def _distinct(text: ByteText) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of each text's distinct shingles, text by text."""
    gram, doc = shingles(text)
    _, at = np.unique(within(gram, doc), return_index=True)
    at = at[np.argsort(doc[at], kind="stable")]
    return gram[at], doc[at]


def _signed_texts(text: ByteText) -> np.ndarray:
    """The registers of each text, as an array (texts, BANDS * ROWS)."""
    gram, doc = _distinct(text)
    return signatures(gram, np.ones(len(gram)), doc, len(text), BANDS * ROWS)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each document, with the document and its group."""
    for batch in batches:
        for first, text in pieces(batch.column("text")):
            own = batch.slice(first, len(text))
            gram, doc = _distinct(text)
            yield pa.RecordBatch.from_arrays([own.column("a").take(pa.array(doc)), own.column("of").take(pa.array(doc)), pa.array(signed(gram))],
                                             names=["a", "of", "gram"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys of each document. Of equal keys in one piece of a batch, only
    that with the smallest doc_id goes on to meet other pieces; the others
    carry it as their partner."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, text in pieces(batch.column("text")):
            sign = _signed_texts(text).reshape(len(text), BANDS, ROWS)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(text), BANDS)).copy()
            for k in range(ROWS):
                band = mix(band ^ sign[:, :, k]) + np.uint64(k)
            band, own = band.ravel(), np.repeat(ids[first:first + len(text)], BANDS)
            equal = np.repeat(signed(text.identities(text.offsets[:-1], text.offsets[1:])), BANDS)
            order = np.lexsort((own, band))
            band, own, equal = band[order], own[order], equal[order]
            head = np.append(True, band[1:] != band[:-1])
            group = np.cumsum(head) - 1
            smallest = own[np.flatnonzero(head)][group]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(band)), pa.array(own), pa.array(smallest, mask=head), pa.array(np.bincount(group)[group]),
                 pa.array(equal)], names=["band", "a", "b", "copies", "text_hash"])


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets of shingles have a Jaccard similarity of ``least``."""
    for batch in batches:
        for first, left in pieces(batch.column("text_a")):
            own = batch.slice(first, len(left))
            sets = []
            for text in (left, whole(own.column("text_b"))):
                gram, pair = shingles(text)
                key, at = np.unique(within(gram, pair), return_index=True)
                sets.append((key, pair[at]))
            both = np.isin(sets[0][0], sets[1][0], assume_unique=True)
            size = [np.bincount(pair, minlength=len(left)) for _, pair in sets]
            common = np.bincount(sets[0][1][both], minlength=len(left))
            yield own.select(["a", "b"]).filter(pa.array(common >= least * (size[0] + size[1] - common)))


def sharing_rare(grams: DataFrame, similarity: float) -> DataFrame:
    """(a, b), b < a: every pair of documents of different groups whose sets of
    shingles can have a Jaccard similarity of ``similarity``, and few others.

    ``grams`` has one row (a, of, gram) per document, its group and shingle. All
    documents list their shingles in one order, the rarest first. Sets that are
    alike enough share so many that the first common one stands early in both lists,
    with enough left behind it. Shingles that most documents hold stand late, so
    they bring no pairs together."""
    held = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("of").alias("low"), F.max("of").alias("high"))
    # A shingle of one group comes first: no pair in question shares it.
    own = Window.partitionBy("a")
    placed = (grams.join(held.where("low < high").select("gram", "n"), "gram", "left")
              .withColumns({"place": F.row_number().over(own.orderBy(F.asc_nulls_first("n"), "gram")), "size": F.count(F.lit(1)).over(own)})
              .where("n is not null"))
    both = 2 * similarity / (1 + similarity)

    def early(share: float):
        """Whether at least ``share`` of the document's shingles stand from here on."""
        return F.col("size") - F.col("place") + 1 >= share * F.col("size") - 1e-6

    small = placed.where(early(both)).drop("n")
    large = placed.where(early(similarity)).select("gram", *(F.col(c).alias(f"{c}_b") for c in ("a", "of", "place", "size")))
    left = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b")) + 1
    meet = ((small["gram"] == large["gram"]) & (F.col("of") != F.col("of_b"))
            & (F.struct("size", "a") < F.struct("size_b", "a_b")) & (F.col("size") >= similarity * F.col("size_b") - 1e-6)
            & (left >= both / 2 * (F.col("size") + F.col("size_b")) - 1e-6))
    return small.join(large, meet).select(F.greatest("a", "a_b").alias("a"), F.least("a", "a_b").alias("b")).distinct()


def near_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(a, b): b is the smallest doc_id among the near duplicates of a, for
    every a that is not the smallest itself.

    First each document is compared with one other of each band, the centre,
    so a group of n copies needs about n comparisons. Where a small band still
    holds documents of several groups, all of them are compared. In a large one,
    most are alike, but not enough. There, ``sharing_rare`` leaves out only pairs
    that cannot reach the similarity."""
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, step: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    # Rows with a partner are spread out; only the others of a band meet.
    met = Window.partitionBy("band", F.when(F.col("b").isNotNull(), F.col("a")))
    shared = stored(texts.mapInArrow(_bands, "band long, a long, b long, copies long, text_hash long")
                    .withColumns({"size": F.sum("copies").over(met), "least": F.min("a").over(met)})
                    .where("b is not null or size > 1")
                    .select("band", "a", F.coalesce("b", "least").alias("b"), "text_hash"), "bands")
    texts = stored(texts.join(shared.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        left = texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"})
        right = texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"})
        return pairs.join(left, "a").join(right, "b").mapInArrow(
            lambda batches: _alike(batches, similarity), "a long, b long")

    hashes = shared.select("a", "text_hash").distinct()
    equal = hashes.join(hashes.groupBy("text_hash").agg(F.min("a").alias("b")), "text_hash").select("a", "b")
    tested = stored(shared.select("a", "b").union(equal).where("b < a").distinct(), "pairs-0")
    groups = components(linked(tested))

    def mixed(members: DataFrame) -> DataFrame:
        """Members of the bands that hold several groups, with their group."""
        members = members.join(groups.withColumnRenamed("b", "of"), "a", "left").withColumn("of", F.coalesce("of", "a"))
        several = members.groupBy("band").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high")
        return members.join(several.select("band"), "band")

    # Of equal texts in one group, the first stands for all.
    rest = stored(mixed(shared.select("band", "a", "text_hash")).groupBy("band", "of", "text_hash").agg(F.min("a").alias("a"))
                  .select("band", "of", "a"), "mixed")
    sizes = rest.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
    small = rest.join(sizes.where(F.col("size") <= FEW), "band")
    other = small.select("band", F.col("a").alias("b"), F.col("of").alias("of_b"))
    close = small.join(other, "band").where("b < a and of != of_b").select("a", "b")

    many = rest.join(sizes.where(F.col("size") > FEW), "band").select("a", "of").distinct()
    grams = stored(texts.withColumnRenamed("doc_id", "a").join(many, "a").mapInArrow(_grams, "a long, of long, gram long"), "grams")
    beside = sharing_rare(grams, similarity)

    pairs = stored(close.union(beside).distinct().join(tested, ["a", "b"], "left_anti"), "pairs-1")
    return components(groups.union(linked(pairs)))


def components(links: DataFrame) -> DataFrame:
    """(a, b): b is the smallest id connected to a, for every a with a smaller one.

    Each round ties all neighbours of an id to the smallest of them, first
    those above the id, then those below. The links are stored after every
    round, until a round changes nothing."""
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def stored(frame: DataFrame, step: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(links.where("b < a").distinct(), "links")
    now, step = state(links), 0
    while True:
        step += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a")
        links = stored(below.select(F.col("b").alias("a"), F.col("m").alias("b")).union(below.select("a", F.col("m").alias("b")))
                       .where("b < a").distinct(), f"round-{step}")
        before, now = now, state(links)
        if now == before:
            return links


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Class of each document: (doc_id, class_id), class_id the smallest doc_id
    among its near duplicates, itself if it has none.

    Two documents are near duplicates if their sets of five-word shingles have
    a Jaccard similarity of ``similarity`` or more; classes follow chains of
    such pairs. NULL is an empty text, and texts without a word are alike.
    Equal doc_ids are one document; rows without doc_id are left out."""
    found = near_groups(docs, similarity).withColumnsRenamed({"a": "doc_id", "b": "class_id"})
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null")
    return ids.join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class: that with the smallest doc_id. Of repeated rows
    one stays; rows without doc_id are left out."""
    found = near_groups(docs, similarity).select(F.col("a").alias("copy"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row"))
    kept = rows.where("id is not null").join(found, F.col("id") == F.col("copy"), "left_anti")
    return kept.dropDuplicates(["id"]).select("row.*")
