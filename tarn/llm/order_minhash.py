"""Order MinHash fingerprints, which follow edit distance.

The items of a text are its 12-byte strings, each numbered by how often it has
occurred before, so that repeats count. Every entry of a fingerprint orders the
items' hashes from a starting point of its own, takes the two smallest, puts
them back into text order and hashes the pair. Two texts agree in an entry if they hold the same items
in the same order, which a moved passage breaks and an edit elsewhere does not.

Long texts choose from the 64 items of smallest rank instead of from all. An
item's rank is never below the hash of its string, so a threshold on that hash
finds these 64 in one pass; a text whose repeats leave fewer takes all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.ordering import with_next

LENGTH = 12
SAMPLE = 64
ENTRIES = 64
_TOP = (1 << 63) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Name a value inside an expression, so that it is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _items(data: Column, size: Column, limit: Column) -> Column:
    """Items whose string hashes to ``limit`` at most, as (rank, at) by rank."""
    string = lambda at: F.xxhash64(F.substring(data, at, F.lit(LENGTH)))
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), size - (LENGTH - 1))), lambda at: string(at) <= limit)
    found = F.sort_array(F.transform(places, lambda at: F.struct(string(at).alias("h"), at.alias("at"))))

    def numbered(found: Column) -> Column:
        new = lambda x, i: (i == 0) | (F.get(found, i - 1)["h"] != x["h"])
        starts = F.filter(F.transform(found, lambda x, i: F.when(new(x, i), i)), F.isnotnull)

        def ranked(starts: Column) -> Column:
            runs = F.transform(starts, lambda s, k: F.sequence(F.lit(0), F.coalesce(F.get(starts, k + 1), F.size(found)) - s - 1))
            return F.sort_array(F.zip_with(found, F.flatten(runs), lambda x, n: F.struct(
                F.when(n == 0, x["h"]).otherwise(F.greatest(x["h"], F.xxhash64(x["h"], n))).alias("rank"),
                n.alias("n"), x["at"].alias("at"), x["h"].alias("h"))))
        return _let(starts, ranked)
    return F.filter(_let(found, numbered), lambda x: x["rank"] <= limit)


def _entries(items: Column) -> Column:
    """The fingerprint of a sample of items in text order."""
    keys = F.sort_array(F.transform(items, lambda x, place: F.struct(F.xxhash64(x["h"], x["n"]).alias("key"), place.alias("place"))))

    def entry(keys: Column, hashes: Column, point: Column) -> Column:
        from_point = F.size(F.filter(hashes, lambda key: key < point))
        nth = lambda k: F.get(keys, (from_point + k) % F.size(keys))
        pair = lambda two: F.hash(F.when(two[0]["place"] <= two[1]["place"], F.array(two[0]["key"], two[1]["key"]))
                                  .otherwise(F.array(two[1]["key"], two[0]["key"])))
        return _let(F.array(nth(0), nth(1)), pair)

    points = F.array(*(F.lit(k * (1 << 64) // ENTRIES - (1 << 63)) for k in range(ENTRIES)))
    return _let(keys, lambda keys: _let(keys["key"], lambda hashes: F.transform(points, lambda point: entry(keys, hashes, point))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as an array of 64 ints.

    NULL counts as an empty text, and equal texts have equal fingerprints."""
    def of(data: Column, size: Column, limit: Column) -> Column:
        enough = lambda few: F.when((F.size(few) >= SAMPLE) | (limit == _TOP), few).otherwise(_items(data, size, F.lit(_TOP)))
        sample = F.slice(_let(_items(data, size, limit), enough), 1, SAMPLE)
        return _entries(F.sort_array(F.transform(sample, lambda x: F.struct(x["at"].alias("at"), x["n"].alias("n"), x["h"].alias("h")))))

    def limited(data: Column, size: Column) -> Column:
        # Twice the sample is expected below the limit, so falling short is rare.
        share = F.lit(2.0 * SAMPLE) / F.greatest(size, F.lit(1))
        limit = F.when(share >= 1, F.lit(_TOP)).otherwise(((share - 0.5) * float(1 << 63) * 2).cast("long"))
        return _let(limit, lambda limit: of(data, size, limit))

    data = F.coalesce(text.cast("string"), F.lit("")).cast("binary")
    return _let(data, lambda data: _let(F.octet_length(data), lambda size: limited(data, size)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(ENTRIES))


def as_text(entries: Column) -> Column:
    """A fingerprint as a string of 8 hexadecimal digits per entry."""
    return F.array_join(F.transform(entries, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it.

    The edit replaces the second half of a text by the beginning of the next
    document's, in descending order of doc_id. Returns doc_id, n_chars,
    edited_sha256, both fingerprints as text, and their likeness to the edited
    text and to the next document. NULL is an empty text; other columns are
    ignored; ``doc_id`` must be unique."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = with_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")), "doc_id",
                     {"text": F.col("text"), "marks": fingerprint(F.col("text"))},
                     4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next.text", F.lit(1), half))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "marks", F.col("next.marks").alias("next_marks"),
                       edited.alias("edited"))
    rows = rows.withColumn("edited_marks", fingerprint(F.col("edited")))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("marks")).alias("fingerprint"), as_text(F.col("edited_marks")).alias("edited_fingerprint"),
                       likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                       likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
