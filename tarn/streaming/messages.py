"""Publishing rows as messages and landing messages from a bus.

A message bus is modelled as a folder of record files (one topic): the
publisher appends JSON bodies through a checkpointed streaming writer,
spread over a chosen number of partitions; the consumer reads the folder
as a stream from its earliest record and lands every record, copies
included, in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarn.sources.files import open_folders
from tarn.streaming.ingest import run_to_end, start


def json_bodies(df: DataFrame) -> DataFrame:
    """One JSON object per row, column names as keys; NULL columns omitted."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("body"))


def publish_messages(stream: DataFrame, sink: str, checkpoint: str, partitions: int = 15,
                     trigger: str = "available_now", name: str | None = None) -> StreamingQuery:
    """Stream rows out as JSON bodies over ``partitions`` partitions.

    A partition is a folder of compressed files. A message's text decides on its
    partition, so each task writes to all of them and no row moves between tasks."""
    bodies = json_bodies(stream).withColumn("partition", F.pmod(F.xxhash64("body"), F.lit(partitions)))
    writer = (bodies.writeStream.format("text").outputMode("append").partitionBy("partition")
              .option("compression", "gzip").option("checkpointLocation", checkpoint))
    with open_folders(stream.sparkSession, partitions):
        return run_to_end(start(writer, trigger, name=name, path=sink))


def read_messages(spark: SparkSession, sink: str) -> DataFrame:
    """Published bodies as a batch table."""
    return spark.read.text(sink).select(F.col("value").alias("body"))


def consume_messages(spark: SparkSession, bus: str, schema: StructType, table: str,
                     checkpoint: str, max_files: int | None = None,
                     trigger: str = "available_now", name: str | None = None) -> StreamingQuery:
    """Land raw records from the start of the bus into a Parquet table.

    Write and read use the same format; a restart resumes after the last
    committed batch."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    writer = (reader.parquet(bus).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return run_to_end(start(writer, trigger, name=name, path=table))


def reconcile_counts(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Rows in the source and in the sink, and whether they agree (one
    aggregation over both inputs tagged by side)."""
    tagged = (source.select(F.lit(1).alias("s"), F.lit(0).alias("t"))
              .unionByName(sink.select(F.lit(0).alias("s"), F.lit(1).alias("t"))))
    counts = tagged.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
                        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("sink_rows"))
    return counts.withColumn("matched", F.col("source_rows") == F.col("sink_rows"))


class Relay:
    """Rows of one table sent through a message system into another table.

    Sink and source are named by Spark format and options, so any system with a
    text ``value`` per message will do. Each stream keeps its own progress, so
    either can be stopped and started again. Messages are landed as they came and
    decoded afterwards."""

    def __init__(self, spark: SparkSession, store: str, sink: tuple[str, dict], source: tuple[str, dict]):
        self.spark, self.store, self.sink, self.source = spark, store, sink, source

    def publish(self, rows: DataFrame, trigger: str = "available_now") -> StreamingQuery:
        """Send each new row of the stream ``rows`` as a JSON object."""
        fmt, options = self.sink
        writer = (json_bodies(rows).withColumnRenamed("body", "value").writeStream.format(fmt).options(**options)
                  .option("checkpointLocation", f"{self.store}/_checkpoints/publish"))
        return run_to_end(start(writer, trigger))

    def land(self, trigger: str = "available_now") -> StreamingQuery:
        """Store all messages that arrived since the last call, from the earliest."""
        fmt, options = self.source
        raw = self.spark.readStream.format(fmt).options(**options).load()
        writer = (raw.writeStream.format("parquet").option("compression", "zstd")
                  .option("checkpointLocation", f"{self.store}/_checkpoints/land"))
        return run_to_end(start(writer, trigger, path=f"{self.store}/messages"))

    def decoded(self, schema: StructType) -> DataFrame:
        """The landed messages as rows of ``schema``."""
        row = F.from_json(F.col("value").cast("string"), schema, {"mode": "FAILFAST"})
        return self.spark.read.parquet(f"{self.store}/messages").select(F.inline(F.array(row)))

    def delivery(self, sent: DataFrame) -> DataFrame:
        """Rows sent and messages landed, and whether they agree."""
        return reconcile_counts(sent, self.spark.read.parquet(f"{self.store}/messages"))
