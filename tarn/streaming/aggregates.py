"""Running aggregates over streams, with the whole result replaced per batch.

The aggregation state lives in Spark's state store (one entry per group,
partitioned by key and checkpointed with the query). Each micro-batch emits
the complete current result, which replaces the result table, so readers
always see every group's running value. Parquet sinks cannot take complete
output directly, hence the per-batch writer. Running means keep their sums in
files instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.streaming.ingest import foreach_batch


def running_aggregate(stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                      result: str, checkpoint: str, trigger: str = "available_now",
                      name: str | None = None) -> StreamingQuery:
    """Maintain ``stream.groupBy(keys).agg(aggs)`` and rewrite ``result`` each batch."""
    grouped = stream.groupBy(*keys).agg(*aggs)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    return foreach_batch(grouped, replace, checkpoint, trigger=trigger, name=name,
                         output_mode="complete")


def running_count(stream: DataFrame, keys: Sequence[str], result: str, checkpoint: str,
                  name: str = "count", **kw) -> StreamingQuery:
    """Running row count per group (NULL is a group)."""
    return running_aggregate(stream, keys, [F.count(F.lit(1)).alias(name)], result,
                             checkpoint, **kw)


def running_mean(stream: DataFrame, keys: Sequence[str], col: str, result: str,
                 checkpoint: str, name: str | None = None, **kw) -> StreamingQuery:
    """Running mean of ``col`` per group, NULLs ignored.

    Sums and counts up to each batch are stored beside ``result``, in a folder
    named by the batch id, and the next batch adds its own. So a batch of few rows
    needs few tasks, where a state store has a task for each of its partitions."""
    spark = stream.sparkSession
    totals = lambda batch_id: f"{result.rstrip('/')}.totals/{batch_id}"

    def add(batch: DataFrame, batch_id: int) -> None:
        value = F.col(col).cast("double")
        (batch.select(*keys, value.alias("__sum"), value.isNotNull().cast("bigint").alias("__count"))
         .write.mode("overwrite").parquet(f"{totals(batch_id)}/new"))
        parts = spark.read.parquet(f"{totals(batch_id)}/new")
        if batch_id:
            parts = parts.unionByName(spark.read.parquet(f"{totals(batch_id - 1)}/all"))
        (parts.groupBy(*keys).agg(F.sum("__sum").alias("__sum"), F.sum("__count").alias("__count"))
         .write.mode("overwrite").parquet(f"{totals(batch_id)}/all"))
        mean = (F.col("__sum") / F.col("__count")).alias(name or f"avg_{col}")
        spark.read.parquet(f"{totals(batch_id)}/all").select(*keys, mean).write.mode("overwrite").parquet(result)

    return foreach_batch(stream, add, checkpoint, **kw)
