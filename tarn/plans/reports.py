"""Reports on deliveries, customers' history, data quality and stored flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.functions.json import valid_json
from tarn.plans import retail
from tarn.session import work_dir
from tarn.sources import files

CUSTOMER_FIELDS = ["name", "email", "address", "city", "state", "zip_code"]
DATE = ["Year", "Month", "DayofMonth"]


def order_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """How many orders of each day were delivered, and how long did it take?"""
    orders = files.read_table(spark, root, "order_feed").groupBy("order_id").agg(F.min("order_timestamp").alias("ordered"))
    done = (files.read_table(spark, root, "status_feed").where("order_status = 'delivered'")
            .groupBy("order_id").agg(F.min("status_timestamp").alias("delivered")))
    hours = (F.col("delivered") - F.col("ordered")) / 3600
    return (orders.join(done, "order_id", "left").groupBy(F.to_date(F.timestamp_seconds("ordered")).alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count("delivered").alias("delivered"), F.avg(hours).alias("avg_hours")))


ORDER_DELIVERY_TIMES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_timestamp FROM order_feed),
     d AS (SELECT order_id, min(status_timestamp) AS at FROM status_feed WHERE order_status = 'delivered' GROUP BY 1)
SELECT CAST(make_timestamp(order_timestamp * 1000000) AS DATE) AS order_date, count(*) AS orders, count(at) AS delivered,
       avg((at - order_timestamp) / 3600.0) AS avg_hours
FROM o LEFT JOIN d USING (order_id) GROUP BY 1"""


def customers_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer, with the period in which it was valid.

    Of changes with equal time, a delete counts first, then the largest values."""
    changes = retail.customers_bronze_clean(spark, root)
    deleted = F.coalesce(F.col("operation") == "DELETE", F.lit(False))
    best = changes.groupBy("customer_id", "timestamp").agg(
        F.max(F.struct(deleted.alias("deleted"), *CUSTOMER_FIELDS)).alias("row"))
    after = F.lead("timestamp").over(Window.partitionBy("customer_id").orderBy("timestamp"))
    return (best.withColumn("valid_to", after).where("not row.deleted")
            .select("customer_id", *(f"row.{c}" for c in CUSTOMER_FIELDS), F.col("timestamp").alias("valid_from"), "valid_to"))


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How many records passed and failed each quality rule, per run?"""
    entry = "array<struct<name: string, dataset: string, passed_records: bigint, failed_records: bigint>>"
    found = F.from_json(valid_json("details"), f"flow_progress struct<data_quality: struct<expectations: {entry}>>")
    rows = files.read_table(spark, root, "run_log").select(
        F.col("origin.update_id").alias("update_id"), F.inline(found["flow_progress"]["data_quality"]["expectations"]))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return (rows.groupBy("update_id", "dataset", F.col("name").alias("expectation"))
            .agg(total("passed_records"), total("failed_records")))


def flights_enriched(spark: SparkSession, root: str, table: str = "flights_enriched") -> DataFrame:
    """The flight table stamped with load time and the user who loaded it."""
    stamped = files.read_table(spark, root, "flights").select(
        F.current_timestamp().alias("ingestiontime"), F.current_user().alias("user"), "*")
    return files.create_table_as(spark, stamped, table, mode="overwrite", path=work_dir(spark, table))


def flights_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Which days of the stored flight table consist of many small files?"""
    path = files.write_partitioned(files.read_table(spark, root, "flights"), work_dir(spark, "flights_by_day"), DATE)
    listed = files.file_inventory(spark.read.parquet(path))
    day = [F.regexp_extract("file_path", f"/{c}=(\\d+)/", 1).cast("int").alias(c) for c in DATE]
    return listed.groupBy(*day).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))


FLIGHTS_PER_DAY_SQL = "SELECT Year, Month, DayofMonth, count(*) AS rows FROM flights GROUP BY ALL"


def purchase_totals_check(spark: SparkSession, root: str, sample: str = (
        '{"ecommerce":{"purchase_revenue_in_usd":1.5,"total_item_quantity":1},"event_timestamp":1,'
        '"items":[{"item_revenue_in_usd":1.5,"quantity":1}],"user_id":"U"}')) -> DataFrame:
    """Does each purchase's stated total equal the sum of its items?

    ``sample`` is a JSON document; its fields and types are the ones read."""
    event = F.from_json(valid_json(F.col("value").cast("string")), F.schema_of_json(F.lit(sample)))
    rows = (files.read_table(spark, root, "click_messages").select("topic", "partition", "offset", "value")
            .dropDuplicates(["topic", "partition", "offset"]).select("partition", "offset", event.alias("e")))
    total = lambda c, kind: F.when(F.size("e.items") > 0, F.aggregate(
        F.col(f"e.items.{c}"), F.lit(None).cast(kind), lambda a, x: F.coalesce(a + x, a, x)))
    return rows.where("e.ecommerce.purchase_revenue_in_usd is not null").select(
        "partition", "offset", "e.user_id", "e.event_timestamp",
        F.col("e.ecommerce.purchase_revenue_in_usd").alias("stated_revenue"), total("item_revenue_in_usd", "double").alias("items_revenue"),
        F.col("e.ecommerce.total_item_quantity").alias("stated_quantity"), total("quantity", "bigint").alias("items_quantity"))
