"""Streaming jobs over the flight and weather tables and the click bus.

* ``stream_copy``: stream an append-only table into a new table with capped
  micro-batches; later appends to the source arrive too.
* ``weather_counts_stream``: running count of observations per airport name
  from the weather bronze table, the whole result replaced per batch.
* ``publish_flight_messages``: flight rows out as JSON message bodies.
* ``land_messages``: bus records landed in a table from the earliest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.plans.flights import bronze_load, flights
from tarn.session import work_dir
from tarn.sources import files
from tarn.streaming import aggregates, ingest, messages


def stream_copy(spark: SparkSession, source: str, target: str, checkpoint: str,
                max_files: int | None = None, max_bytes: int | None = None,
                trigger: str = "available_now", name: str | None = None):
    """Named, checkpointed append of the source table's rows into ``target``."""
    stream = ingest.table_stream(spark, source, max_files=max_files, max_bytes=max_bytes)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    q = ingest.start(writer, trigger, name=name, path=target)
    return ingest.run_to_end(q) if trigger in ("available_now", "once") else q


def weather_counts_stream(spark: SparkSession, bronze: str, result: str, checkpoint: str,
                          max_bytes: int = 5096, trigger: str = "available_now"):
    """Observations per DISPLAY_AIRPORT_NAME over the bronze table as a
    byte-capped stream; every batch rewrites the complete result."""
    stream = ingest.table_stream(spark, bronze, max_bytes=max_bytes)
    return aggregates.running_count(stream, ["DISPLAY_AIRPORT_NAME"], result, checkpoint,
                                    trigger=trigger)


def publish_flight_messages(spark: SparkSession, root: str, partitions: int = 15) -> DataFrame:
    """Land the flights as a bronze table, stream it out as JSON bodies over
    ``partitions`` partitions with its own checkpoint, and read the sink."""
    base = work_dir(spark, "flight_messages")
    bronze_load(spark, flights(spark, root), "flights_publish_source", f"{base}/source")
    messages.publish_messages(ingest.table_stream(spark, f"{base}/source"), f"{base}/sink",
                              f"{base}/_checkpoints/publish", partitions=partitions)
    return messages.read_messages(spark, f"{base}/sink")


def land_messages(spark: SparkSession, bus: str, table: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Land every bus record from the start of the stream, copies included."""
    schema = spark.read.parquet(bus).schema
    messages.consume_messages(spark, bus, schema, table, checkpoint, max_files=max_files)
    return spark.read.parquet(table)


def reconcile_landing(spark: SparkSession, root: str, landed: DataFrame) -> DataFrame:
    """Source messages against landed messages."""
    return messages.reconcile_counts(files.read_table(spark, root, "click_messages"), landed)
