"""Assignment of documents to shards by a weighted tree of hash draws.

Shards stand in racks, racks in regions. A document descends the tree: at each
level every child draws a hash value for it, scaled by the weight below that
child, and the smallest draw wins. A change of weights therefore moves
documents only to or from the subtrees whose weights changed. A shard that is
added as a region of its own takes documents from all others, and none moves
between those."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.ordering import numbered


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def shard_tree(count: int, regions: int = 2, racks: int = 4, per_rack: int = 5) -> list[Shard]:
    """Equal shards 0 to ``count`` - 1. The planned places fill up rack by rack;
    every shard beyond them is a region of its own."""
    planned = regions * racks * per_rack
    return [Shard(k, f"region-{k // (racks * per_rack)}", f"rack-{k // per_rack}") if k < planned
            else Shard(k, f"region-of-{k}", f"rack-of-{k}") for k in range(count)]


def _choose(key: Column, children: Column) -> Column:
    """The child that wins ``key``: each draws an exponential variate whose rate
    is its weight, fixed by key and name, and the smallest wins."""
    unit = lambda child: (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / F.lit(float(1 << 53))
    draws = F.transform(children, lambda child: F.struct((-F.log(unit(child)) / child["weight"]).alias("draw"), child.alias("child")))
    return F.array_min(draws)["child"]


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """The shard number for ``key``; NULL is a key like any other."""
    tree: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for shard in shards:
        if shard.weight > 0:
            tree[shard.region][shard.rack].append(shard)

    def node(name: str, members: Sequence[Shard], below: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(sum(s.weight for s in members))).alias("weight"), below.alias("below"))

    regions = F.array(*(
        node(f"region:{region}", [s for members in racks.values() for s in members], F.array(*(
            node(f"rack:{rack}", members, F.array(*(node(f"shard:{s.number}", [s], F.lit(s.number)) for s in members)))
            for rack, members in racks.items())))
        for region, racks in tree.items()))
    return _choose(key, _choose(key, _choose(key, regions)["below"])["below"])["below"]


def shard_documents(docs: DataFrame, shards: Sequence[Shard], grown: Sequence[Shard] | None = None) -> DataFrame:
    """Deal every document to a shard by its doc_id alone.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32
    (unsigned), shard, slot (position in the shard, from 0 without gaps) and
    grown_shard, the shard under the tree ``grown``. NULL is an empty text.
    A NULL doc_id is a key like any other; other columns are ignored."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(F.col("doc_id"), shards).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return numbered(rows, "shard", "doc_id").select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
