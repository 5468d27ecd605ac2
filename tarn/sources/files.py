"""Readers, writers and table registration over files.

A dataset folder holds one Parquet dataset per table, named ``<table>.parquet``.
Everything else (CSV exports, JSON landing files, bronze tables) is read and
written through the functions below so that formats, header handling and
schema modes are chosen in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.session import setting


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the dataset folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dataset folder (columnar, pushdown-capable).

    Timestamps in the tables are UTC instants and dates derive from them in
    UTC, so the session time zone is pinned to UTC for the jobs."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None where nothing is stored yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def csv_scan(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV with header names; every column is read as text."""
    return spark.read.option("header", header).option("inferSchema", False).csv(path)


def csv_scan_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV with types guessed from the values; a column holding any marker
    text such as ``M`` or ``T`` stays a string. Inference costs one extra
    pass over the files, so production jobs should prefer a declared schema."""
    return (spark.read.option("header", header).option("inferSchema", True)
            .csv(path))


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a dataset at ``path``. Never point this at a path the same
    plan reads: the old files are removed before the new ones are written."""
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str],
                      mode: str = "overwrite") -> str:
    """Lay data out in one directory per value of ``cols``.

    Rows are first gathered by the partition columns, so that a directory gets
    few files. Spark splits values that hold too many rows for one task."""
    (df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols).parquet(path))
    return path


def open_folders(spark: SparkSession, count: int) -> AbstractContextManager[None]:
    """Inside the block, a task that writes to at most ``count`` folders keeps a file
    open in each. Otherwise it sorts all its rows by folder first."""
    # Spark starts to sort as soon as the limit is reached, not only beyond it.
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(count + 1))


def csv_sink(df: DataFrame, path: str, header: bool = True) -> str:
    """Export a result as comma-separated text; NULL is an empty field, and
    spaces around a text stay."""
    (df.write.mode("overwrite").option("header", header).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: StructType | None = None, options: dict | None = None,
                   partitioned: bool = False) -> DataFrame:
    """Expose existing files as a named table; a refresh picks up new files.

    A partitioned table takes its columns from the files and directories."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    kwargs = dict(options or {})
    if schema is not None:
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **kwargs)
    else:
        spark.catalog.createTable(name, path=path, source=fmt, **kwargs)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Make files and partition folders that others wrote since visible."""
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_table_as(spark: SparkSession, df: DataFrame, name: str, mode: str = "error",
                    path: str | None = None) -> DataFrame:
    """Materialize a query as a managed table, or an external one at ``path``.

    Modes: ``error`` (create, fail if present), ``ignore`` (if not exists) and
    ``overwrite`` (replace, possibly with a new schema)."""
    writer = df.write.mode(mode).format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return spark.table(name)


def file_inventory(df: DataFrame) -> DataFrame:
    """Rows and bytes per data file of a file-based DataFrame.

    Reads only the hidden file metadata, so the scan touches no user column."""
    return (df.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_size").alias("file_size"))
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes")))


def text_columns(df: DataFrame) -> int:
    """Number of columns read as text."""
    return sum(1 for f in df.schema.fields if f.dataType.simpleString() == "string")
