"""Tables that a stream keeps up to date by adding one small result per batch.

Each micro-batch writes its result to a folder named by its batch id, so a batch
that is delivered again replaces its own result and counts once. A ``merge``
function says how results combine (sums, latest changes). From time to time all
results so far are folded into one, so readers open that and later ones only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.sources.files import read_if_present

Merge = Callable[[DataFrame], DataFrame]


def _folded_through(spark: SparkSession, path: str) -> int:
    """Last batch in the folded result; -1 before there is one."""
    done = read_if_present(spark, f"{path}/_folded_through")
    return -1 if done is None else done.agg(F.max("batch_id")).first()[0]


def _merged(spark: SparkSession, path: str, merge: Merge, through: int, last: int | None = None) -> DataFrame:
    later = spark.read.parquet(path).where(F.col("batch_id") > through)
    later = (later if last is None else later.where(F.col("batch_id") <= last)).drop("batch_id")
    return merge(later if through < 0 else later.unionByName(spark.read.parquet(f"{path}/_folded/{through}")))


def merged_batches(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """The results of all batches, combined."""
    return _merged(spark, path, merge, _folded_through(spark, path))


def fold_batches(spark: SparkSession, path: str, merge: Merge, before: int | None = None) -> None:
    """Store the combined results of all batches so far, or of those ``before`` one.

    They count once the last batch id is recorded, so a broken-off fold is done again."""
    through = _folded_through(spark, path)
    stored = read_if_present(spark, path)
    if stored is not None and before is not None:
        stored = stored.where(F.col("batch_id") < before)
    last = None if stored is None else stored.agg(F.max("batch_id")).first()[0]
    if last is None or last <= through:
        return
    _merged(spark, path, merge, through, last).write.mode("overwrite").parquet(f"{path}/_folded/{last}")
    spark.createDataFrame([(last,)], "batch_id bigint").write.mode("append").parquet(f"{path}/_folded_through")
