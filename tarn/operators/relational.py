"""Relational building blocks: projections, filters, grouping, sets, top-k.

Each function takes and returns DataFrames and is written so that Catalyst
can push filters and column pruning into the scan and split aggregates into
a partial (map-side) and a final step. Set operations deduplicate both sides
before they meet, so the shuffle carries distinct keys rather than raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def project(df: DataFrame, exprs: Mapping[str, str | Column]) -> DataFrame:
    """Select, rename and derive columns in one projection."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(name)
                       for name, e in exprs.items()])


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right[c]) for c in cols])


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of either input (SQL ``UNION``)."""
    return a.unionByName(b).distinct()


def set_minus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``; NULLs compare equal (SQL ``EXCEPT``).

    Both sides are deduplicated first so only distinct keys are shuffled."""
    cols = a.columns
    left, right = a.distinct(), b.select(*cols).distinct()
    return left.join(right, null_safe_on(left, right, cols), "left_anti")


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs (SQL ``INTERSECT``)."""
    cols = a.columns
    left, right = a.distinct(), b.select(*cols).distinct()
    return left.join(right, null_safe_on(left, right, cols), "left_semi")


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "count",
                col: str | None = None) -> DataFrame:
    """Rows per group (NULL is a group); with ``col``, non-NULL values only."""
    measure = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.groupBy(*keys).agg(measure.alias(name))


def null_percentage(df: DataFrame, col: str, name: str = "null_pct") -> DataFrame:
    """100 x NULL rows / all rows in one pass; NULL for an empty input."""
    return df.agg(F.try_divide(F.count_if(F.col(col).isNull()) * F.lit(100.0),
                               F.count(F.lit(1))).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-partition top-k
    followed by one small merge (``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(k)


def pivot_sum(df: DataFrame, keys: Sequence[str], pivot_col: str,
              values: Sequence[str], measure: str) -> DataFrame:
    """One column per listed value holding the sum of ``measure``; an empty
    cell is NULL. Listing the values avoids a separate distinct job."""
    return df.groupBy(*keys).pivot(pivot_col, list(values)).agg(F.sum(measure))


def dense_grid_counts(df: DataFrame, row_keys: Sequence[str], col_key: str, name: str) -> DataFrame:
    """Counts for every (row-key group, non-NULL column value) combination,
    zero where no row has it.

    The distinct row keys travel as one array, so they should be few, such as
    months. The values of ``col_key`` may be any number: each is a row that
    unfolds the array, and the counts join it."""
    groups = df.select(F.struct(*row_keys).alias("g")).agg(F.collect_set("g")).scalar()
    grid = (df.where(F.col(col_key).isNotNull()).select(col_key).distinct()
            .select(F.col(col_key).alias("value"), F.explode(groups).alias("g")))
    counts = df.groupBy(col_key, F.struct(*row_keys).alias("of")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, (F.col("value") == F.col(col_key)) & F.col("g").eqNullSafe(F.col("of")), "left").select(
        F.col("value").alias(col_key), "g.*", F.coalesce("n", F.lit(0)).alias(name))


def profile(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Column profile reshaped to a row per column, in one aggregation pass.

    Count, min and max (as text), mean and sample standard deviation are exact.
    Quartiles are approximate (``accuracy``), and so are distinct counts, from
    a sketch of hashed values with about 1.6 % standard error."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("all_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"c{i}"), F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)))).alias(f"d{i}")]
        if isinstance(f.dataType, NumericType):
            aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
                     F.percentile_approx(c.cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    rows = []
    for i, f in enumerate(df.schema.fields):
        numeric = isinstance(f.dataType, NumericType)
        none = F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("count"),
            (F.col("all_rows") - F.col(f"c{i}")).alias("nulls"), F.coalesce(F.col(f"d{i}"), F.lit(0)).alias("distinct"),
            F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
            (F.col(f"m{i}") if numeric else none).alias("mean"), (F.col(f"s{i}") if numeric else none).alias("stddev"),
            *((F.col(f"q{i}")[k] if numeric else none).alias(q) for k, q in enumerate(("p25", "p50", "p75")))))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns to the given types; text that does not convert
    becomes NULL instead of failing the job."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any of ``cols`` is NULL."""
    return df.na.drop("any", subset=list(cols))


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in chosen columns with a per-column value."""
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values
                       else F.col(c) for c in df.columns])


def replace_sentinels(df: DataFrame, mapping: Mapping[str, Mapping[object, object]]) -> DataFrame:
    """Swap exact marker values per column (case and spaces count)."""
    out = []
    for c in df.columns:
        if c in mapping:
            expr = None
            for old, new in mapping[c].items():
                expr = (F.when(F.col(c) == F.lit(old), F.lit(new)) if expr is None
                        else expr.when(F.col(c) == F.lit(old), F.lit(new)))
            out.append(expr.otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
