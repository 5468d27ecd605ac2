"""What a job read from storage, by Spark's own task metrics.

Spark reports the bytes that each task read. ``event_log`` writes these reports
for everything that runs inside it, and ``bytes_read`` adds them up by job group."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EVENT = ("Event string, `Stage ID` bigint, `Stage Info` struct<`Stage ID`: bigint>, Properties map<string, string>, "
          "`Task Metrics` struct<`Input Metrics`: struct<`Bytes Read`: bigint>>")


@contextmanager
def event_log(spark: SparkSession, folder: str) -> Iterator[None]:
    """Write the events of all jobs inside the block to ``folder``."""
    context, jvm = spark.sparkContext._jsc.sc(), spark.sparkContext._jvm
    hadoop = context.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(hadoop)
    fs.mkdirs(path)
    conf = context.getConf().set("spark.eventLog.compress", "false").set("spark.eventLog.rolling.enabled", "false")
    log = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "jobs", jvm.scala.Option.empty(), fs.makeQualified(path).toUri(), conf, hadoop)
    log.start()
    context.addSparkListener(log)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(log)
        log.stop()


def bytes_read(spark: SparkSession, folder: str) -> DataFrame:
    """(job_group, bytes_read) from the event log in ``folder``."""
    events = spark.read.schema(_EVENT).json(folder)
    stages = events.where("Event = 'SparkListenerStageSubmitted'").select(
        F.col("`Stage Info`.`Stage ID`").alias("stage"), F.col("Properties")["spark.jobGroup.id"].alias("job_group")).distinct()
    tasks = events.where("Event = 'SparkListenerTaskEnd'").groupBy(F.col("`Stage ID`").alias("stage")).agg(
        F.sum("`Task Metrics`.`Input Metrics`.`Bytes Read`").alias("bytes"))
    return stages.join(tasks, "stage").groupBy("job_group").agg(F.sum("bytes").alias("bytes_read"))
