"""Neighbours and numbering in a table's global order, without one task that
sorts all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_of(df: DataFrame, key: str, ranges: int) -> Column:
    """Which of about ``ranges`` equally filled ranges of a numeric key a row
    is in, ascending. The bounds are quantiles of the whole column; they are
    held as blocks, so that a row looks through two short lists."""
    ranges = max(1, ranges)
    found = df.select(F.percentile_approx(key, [k / ranges for k in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    bounds = sorted(set(found or []))
    width = max(1, int(len(bounds) ** 0.5))
    blocks = [bounds[k:k + width] for k in range(0, len(bounds), width)]
    if not blocks:
        return F.lit(0)
    lasts = F.array(*(F.lit(b[-1]) for b in blocks))
    table = F.array(*(F.array(*(F.lit(x) for x in b)) for b in blocks))
    count = lambda values: F.size(F.filter(values, lambda bound: bound < F.col(key)))
    block = count(lasts)
    return block * width + F.coalesce(count(F.get(table, block)), F.lit(0))


def with_next(df: DataFrame, key: str, values: dict[str, Column], ranges: int) -> DataFrame:
    """``key``, the ``values`` computed from each row, and ``next``: a struct of
    the values of the row with the next smaller key. The row with the smallest
    key gets those of the largest.

    Rows meet their neighbour inside a range of keys. Only one row for each
    range, at most ``ranges`` rows, travels to the range above it."""
    own = F.struct(*(value.alias(name) for name, value in values.items()))
    place = range_of(df, key, ranges)
    ordered = Window.orderBy("range")  # over one row per range
    borders = (df.select(F.col(key), place.alias("range")).groupBy("range").agg(F.max(key).alias("top"))
               .select(F.col("range").alias("to"), F.coalesce(F.lag("top").over(ordered), F.max("top").over(
                   ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("wanted")))
    heads = (df.join(F.broadcast(borders), df[key] == F.col("wanted")).select("to", own.alias("head"))
             .dropDuplicates(["to"]))
    inside = Window.partitionBy("range").orderBy(F.desc("key"))
    rows = df.select(F.col(key).alias("key"), place.alias("range"), own.alias("own")).withColumn(
        "inner", F.lead("own").over(inside))
    return rows.join(heads, F.col("range") == F.col("to"), "left").select(
        F.col("key").alias(key), "own.*", F.coalesce("inner", "head").alias("next"))


def numbered(df: DataFrame, group: str, key: str, parts: int = 512) -> DataFrame:
    """Add ``slot``, which counts the rows of each group from 0 without gaps.

    Rows are counted in ``parts`` hashed parts per group, and each part starts
    where the one before it ends, so that no task holds a whole group."""
    part = F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts))
    placed = df.withColumn("part", part)
    sizes = placed.groupBy(F.col(group).alias("of"), F.col("part").alias("nth")).agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("of").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("of", "nth", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy(key))
    return (placed.withColumn("inner", inside)
            .join(starts, (F.col(group) == F.col("of")) & (F.col("part") == F.col("nth")))
            .withColumn("slot", F.col("start") + F.col("inner") - 1).drop("part", "inner", "of", "nth", "start"))
