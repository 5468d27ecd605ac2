"""File layout: compaction and multi-column clustering (Z-order).

Both rewrite a table to a new location with exactly the same rows. Neither
ever writes over the files it reads.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
# One task sorts the rows of a clustered file, which take far more memory than on disk.
SORTED_ROWS = 2_000_000


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a storage listing, no scan)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def path_file_count(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            n += 1
    return n


def compact_files(spark: SparkSession, src: str, dst: str,
                  target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite the many small files under ``src`` as about
    ``total bytes / target_bytes`` files under ``dst``.

    Partitions are merged without a shuffle (``coalesce``): each output file
    is a run of neighbouring input splits, so file sizes stay even."""
    if dst.rstrip("/") == src.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    n = files_for(spark, src, target_bytes)
    df = spark.read.parquet(src)
    out = df.coalesce(n) if df.rdd.getNumPartitions() > n else df.repartition(n)
    out.write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def _bucket(col: Column, bounds: list) -> Column:
    """Index of the range holding ``col`` among sorted ``bounds``, as a
    balanced tree of comparisons (log2 of the bucket count per row)."""
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(col < F.lit(bounds[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))
    if not bounds:
        return F.lit(0)
    return F.when(col.isNull(), F.lit(0)).otherwise(build(0, len(bounds)) + F.lit(1))


def _sample_bounds(df: DataFrame, col: str, buckets: int, sample_rows: int, seed: int) -> list:
    """Equal-frequency range boundaries of a column from a bounded sample.

    The sample (at most about ``sample_rows`` values) is drawn in parallel;
    only it reaches the driver, where it is sorted and cut into quantiles,
    so skewed columns get boundaries by frequency and text columns work too."""
    total = df.count()
    fraction = min(1.0, 2.0 * sample_rows / max(total, 1))
    values = sorted(r[0] for r in (df.select(col).where(F.col(col).isNotNull())
                                   .sample(fraction=fraction, seed=seed).collect()))
    if not values:
        return []
    cuts = []
    for i in range(1, buckets):
        v = values[min(len(values) - 1, (i * len(values)) // buckets)]
        if not cuts or v > cuts[-1]:
            cuts.append(v)
    return cuts


def zorder_key(df: DataFrame, cols: Sequence[str], bits: int = 8,
               sample_rows: int = 100_000, seed: int = 17) -> Column:
    """Interleaved bits of each column's range bucket (a Morton code)."""
    if not 1 <= len(cols) <= 4:
        raise ValueError("cluster on 1 to 4 columns")
    buckets = [_bucket(F.col(c), _sample_bounds(df, c, 2 ** bits - 1, sample_rows, seed))
               for c in cols]
    k = len(cols)
    z = F.lit(0).cast("bigint")
    for bit in range(bits):
        for j, b in enumerate(buckets):
            piece = F.shiftleft(F.shiftright(b.cast("bigint"), bit).bitwiseAND(F.lit(1)), bit * k + j)
            z = z.bitwiseOR(piece)
    return z


def files_for(spark: SparkSession, src: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """How many files of about ``target_bytes`` hold what is under ``src``."""
    return max(1, math.ceil(path_bytes(spark, src) / target_bytes))


def cluster_zorder(df: DataFrame, cols: Sequence[str], n_files: int) -> DataFrame:
    """Place rows with similar values of ``cols`` in the same files.

    Rows are range-partitioned on the Z-order key into ``n_files`` partitions
    and sorted within each, so every file covers a narrow range of every
    chosen column and file statistics let filters skip most files. There are more
    files than ``n_files`` if one would hold more than ``SORTED_ROWS`` rows."""
    key = zorder_key(df, cols)
    n_files = max(n_files, math.ceil(df.count() / SORTED_ROWS))
    return (df.withColumn("__z", key).repartitionByRange(n_files, "__z")
            .sortWithinPartitions("__z", *cols).drop("__z"))


def write_clustered(df: DataFrame, cols: Sequence[str], n_files: int, dst: str) -> None:
    cluster_zorder(df, cols, n_files).write.mode("errorifexists").parquet(dst)
