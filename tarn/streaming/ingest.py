"""Checkpointed file ingestion and streaming-table plumbing.

A *landing folder* receives files over time. Ingestion reads it as a file
stream, so each file is taken exactly once across runs and restarts (the
checkpoint remembers which files were committed), stamps every row with its
load time and source file, and appends to a bronze table. Downstream tables
read the bronze table as a stream in turn.

Runs are triggered explicitly: ``available_now`` drains the backlog in one or
more capped micro-batches and stops; ``interval`` runs on a fixed period;
``continuous`` runs micro-batches back to back. A stopped run resumes from
its checkpoint without loss or repeats.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tarn.session import setting

AUDIT_COLUMNS = ["proc_time", "source_file"]


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "json",
                max_files: int | None = None, max_bytes: int | None = None,
                recursive: bool = True) -> DataFrame:
    """A stream over the files of ``path`` with a declared schema.

    Micro-batches can be capped by file count or by bytes (not both; at least
    one file is always taken)."""
    if max_files is not None and max_bytes is not None:
        raise ValueError("cap micro-batches by files or by bytes, not both")
    reader = spark.readStream.schema(schema).format(fmt)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes))
    return reader.load(path)


def relative_source_file(landing: str) -> "F.Column":
    """Path of each row's file relative to the landing folder."""
    tail = re.escape(landing.rstrip("/").split(":", 1)[-1].lstrip("/"))
    return F.regexp_extract(F.col("_metadata.file_path"), f"{tail}/(.*)$", 1)


def with_audit(df: DataFrame, landing: str) -> DataFrame:
    """Stamp rows with their load time and the landing file they came from."""
    return (df.withColumn("proc_time", F.current_timestamp())
            .withColumn("source_file", relative_source_file(landing)))


def start(writer: DataStreamWriter, trigger: str = "available_now",
          interval: str = "10 seconds", name: str | None = None,
          path: str | None = None) -> StreamingQuery:
    """Start a stream with one of the trigger modes."""
    if name:
        writer = writer.queryName(name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger == "interval":
        writer = writer.trigger(processingTime=interval)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    elif trigger != "continuous":
        raise ValueError(f"unknown trigger {trigger}")
    return writer.start(path) if path is not None else writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a drain run to stop, or for a running stream to catch up.

    Spark looks up a batch's files in a job of one task per file; meanwhile,
    it uses no more tasks than run at once."""
    spark = SparkSession.active()
    tasks = str(spark.sparkContext.defaultParallelism)
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks):
        if query.isActive:
            try:
                query.awaitTermination()
            finally:
                if query.isActive:
                    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_files(spark: SparkSession, landing: str, schema: StructType, table: str,
                 checkpoint: str, fmt: str = "json", trigger: str = "available_now",
                 max_files: int | None = None, max_bytes: int | None = None,
                 name: str | None = None, wait: bool = True,
                 relative_to: str | None = None, interval: str = "10 seconds") -> StreamingQuery:
    """Append newly landed files, with load time and source file, to a
    bronze Parquet table. Each file is loaded once however often this runs.

    ``source_file`` is the file's path below ``relative_to`` (default: the
    landing folder itself)."""
    rows = with_audit(file_stream(spark, landing, schema, fmt, max_files, max_bytes),
                      relative_to or landing)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    q = start(writer, trigger, interval, name=name, path=table)
    return run_to_end(q) if wait and trigger in ("available_now", "once") else q


def table_stream(spark: SparkSession, table: str, max_files: int | None = None,
                 max_bytes: int | None = None) -> DataFrame:
    """Read an append-only Parquet table (a stream sink or batch output) as a stream."""
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None and max_bytes is not None:
        raise ValueError("cap micro-batches by files or by bytes, not both")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes))
    return reader.parquet(table)


def foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: str = "available_now", name: str | None = None,
                  output_mode: str = "append", wait: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` for each micro-batch, with a checkpoint."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(fn))
    q = start(writer, trigger, interval, name=name)
    return run_to_end(q) if wait and trigger in ("available_now", "once") else q


def batch_output(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; a replayed batch overwrites it."""
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All micro-batch outputs of a table written with ``batch_output``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def relanded_files(loaded: DataFrame, landed: DataFrame) -> DataFrame:
    """Files whose landed rows differ from those that were loaded from them.

    A file is loaded once by its name, so a corrected one that lands again under
    that name is passed over. Both sides have ``source_file`` and the same other
    columns. Their rows are compared as bags: order doesn't matter, repeats count
    and NULL equals NULL. Returns source_file, loaded_rows, landed_rows, missed_rows
    (landed, but not loaded) and stale_rows (loaded, but no longer there)."""
    sides = (loaded.withColumn("__side", F.lit(-1)).unionByName(landed.withColumn("__side", F.lit(1))))
    rows = sides.groupBy(*loaded.columns).agg(F.count_if(F.col("__side") < 0).alias("loaded"), F.count_if(F.col("__side") > 0).alias("landed"))
    more = F.col("landed") - F.col("loaded")
    return (rows.groupBy("source_file").agg(
        F.sum("loaded").alias("loaded_rows"), F.sum("landed").alias("landed_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("missed_rows"), F.sum(F.greatest(-more, F.lit(0))).alias("stale_rows"))
        .where("missed_rows + stale_rows > 0"))
