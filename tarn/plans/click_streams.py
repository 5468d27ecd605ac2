"""Shop messages as they arrive: an event table that sets faulty messages aside,
and sales that are kept up to date by a stream that keeps running.

The bus delivers at least once. Copies of a message have equal topic, partition
and offset, and may arrive any time apart, so the streams remember the messages
they have seen in their checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.json import parse_json_columns
from tarn.functions.scalar import epoch_micros_to_date
from tarn.operators import tables as tb
from tarn.plans.clickstream import EVENT_TABLE_COLUMNS, create_event_table
from tarn.sources import schemas
from tarn.streaming import folding, ingest

MESSAGE = ["topic", "partition", "offset"]


def _new_messages(spark: SparkSession, bus: str, max_files: int | None) -> DataFrame:
    """Every message of the bus once."""
    return ingest.table_stream(spark, bus, max_files=max_files).select(*MESSAGE, "value").dropDuplicates(MESSAGE)


class EventTable:
    """Click events in a table with rules of its own, and a quarantine beside it."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.events, self.quarantine = spark, f"{store}/events", f"{store}/quarantine"
        self.checkpoint = f"{store}/_checkpoints/events"
        if not tb.table_rules(spark, self.events):
            create_event_table(spark, self.events)

    def load(self, bus: str, max_files: int | None = None) -> DataFrame:
        """Take the messages that arrived since the last call. Those that break no
        rule of the event table become events; the others go to the quarantine,
        which is returned, with the names of the rules they break."""
        def split(batch: DataFrame, batch_id: int) -> None:
            parsed = parse_json_columns(batch, F.col("value").cast("string"), schemas.CLICK_EVENT, keep=(*MESSAGE, "value"))
            parsed = parsed.withColumn("event_date", epoch_micros_to_date("event_timestamp"))
            judged = parsed.withColumn("broken_rules", tb.broken_rules(tb.table_rules(self.spark, self.events))).persist()
            try:
                good = judged.where(F.size("broken_rules") == 0).select(*EVENT_TABLE_COLUMNS, "event_date")
                tb.write_batch(good, self.events, batch_id)
                tb.write_batch(judged.where(F.size("broken_rules") > 0).select(*MESSAGE, "value", "broken_rules"),
                               self.quarantine, batch_id)
            finally:
                judged.unpersist()

        ingest.foreach_batch(_new_messages(self.spark, bus, max_files), split, self.checkpoint)
        return self.spark.read.parquet(self.quarantine).drop("batch_id")


def _total_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_date", "item_id").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


class ItemSales:
    """Units and revenue per item and day, from purchases as they arrive."""

    def __init__(self, spark: SparkSession, store: str, fold_every: int = 100):
        self.spark, self.sales, self.fold_every = spark, f"{store}/item_sales", fold_every
        self.checkpoint = f"{store}/_checkpoints/item_sales"

    def start(self, bus: str, interval: str = "10 seconds", max_files: int | None = None) -> StreamingQuery:
        """Look for new messages every ``interval`` until the query is stopped.
        Started again, it goes on where it was stopped."""
        def add(batch: DataFrame, batch_id: int) -> None:
            if batch_id and batch_id % self.fold_every == 0:
                folding.fold_batches(self.spark, self.sales, _total_sales, before=batch_id)
            events = parse_json_columns(batch, F.col("value").cast("string"), schemas.PURCHASE)
            lines = events.where("ecommerce.purchase_revenue_in_usd is not null").select(
                epoch_micros_to_date("event_timestamp").alias("sale_date"), F.inline("items"))
            sums = _total_sales(lines.withColumnsRenamed({"quantity": "units", "item_revenue_in_usd": "revenue"}))
            sums.write.mode("overwrite").parquet(ingest.batch_output(self.sales, batch_id))

        return ingest.foreach_batch(_new_messages(self.spark, bus, max_files), add, self.checkpoint,
                                    trigger="interval", interval=interval)

    def so_far(self) -> DataFrame:
        """Sales of all finished batches, also while the stream runs."""
        return folding.merged_batches(self.spark, self.sales, _total_sales)
