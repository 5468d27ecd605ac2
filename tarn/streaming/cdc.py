"""Apply a change stream incrementally, keeping deletes as tombstones.

The stream of validated changes is reduced per key by a streaming
aggregation; Spark's state store (partitioned by key across the cluster and
checkpointed with the query) holds each key's winning change, tombstones
included, so a late change older than a delete can never revive the key.
In update mode each micro-batch emits the winners of the keys it touched;
they are written to a folder named by batch id, so a replayed batch
overwrites its own output. When a run ends, its batches are folded into one
compact table of winners, so readers open that table and later batches only.
The visible table keeps each key's latest winner and hides tombstones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.operators import cdc
from tarn.streaming.folding import fold_batches, merged_batches
from tarn.streaming.ingest import batch_output, foreach_batch


def apply_changes_stream(changes: DataFrame, state_dir: str, checkpoint: str,
                         keys: Sequence[str], sequence_by: str, delete_when: Column,
                         columns: Sequence[str], load_time: str | None = None,
                         trigger: str = "available_now", name: str | None = None) -> StreamingQuery:
    """Maintain per-key winners of a streaming change feed under ``state_dir``."""
    winners = cdc.reduce_changes(changes, keys, sequence_by, delete_when, columns, load_time)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_output(state_dir, batch_id))

    query = foreach_batch(winners, write, checkpoint, trigger=trigger, name=name, output_mode="update")
    if not query.isActive:
        fold_batches(changes.sparkSession, state_dir, lambda rows: cdc.latest_winners(rows, keys))
    return query


def current_table(spark: SparkSession, state_dir: str, keys: Sequence[str],
                  columns: Sequence[str], load_time: str | None = None) -> DataFrame:
    """The visible current rows: latest winner per key, tombstones hidden."""
    winners = merged_batches(spark, state_dir, lambda rows: cdc.latest_winners(rows, keys))
    return cdc.visible(winners, keys, columns, load_time)
