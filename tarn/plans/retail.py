"""Retail feeds: orders, customer changes and order statuses.

Dataset graph (each arrow is a job; streaming tables read their input once
per landed row, derived tables are recomputed from their inputs):

    orders landing   -> orders_bronze   -> orders_silver -> orders_by_date (added up per batch)
    customers landing-> customers_bronze -> customers_bronze_clean
                     -> customers_silver (current, via change data capture)
                     -> customer_counts_state_gold
    orders_silver + customers_silver -> subscribed_order_emails
    statuses landing -> status_bronze -> status_silver
    status_silver + subscribed_order_emails -> email_updates

The batch functions take feed DataFrames (for instance the landed tables of
a dataset folder) and compute the same tables in one pass; ``RetailFeeds``
runs the incremental version over landing folders with checkpoints, and
``RetailUpdate`` runs all of its jobs as one update.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.scalar import epoch_seconds_to_timestamp
from tarn.operators import cdc
from tarn.operators import quality as dq
from tarn.operators import tables as tb
from tarn.sources import files, schemas
from tarn.streaming import cdc as scdc
from tarn.streaming import folding, ingest

# Orders must be placed after this instant (UTC), or the update fails.
ORDER_DATE_FLOOR = datetime.datetime(2021, 1, 1, tzinfo=datetime.timezone.utc)

# Default status cutoff (epoch seconds): only later statuses are notified.
STATUS_CUTOFF = 1691942211

# A valid customer email: local part, domain and a 2 to 5 letter suffix.
EMAIL_PATTERN = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$"

CUSTOMER_ATTRS = ["name", "email", "address", "city", "state", "zip_code"]
CUSTOMER_COLUMNS = CUSTOMER_ATTRS + ["timestamp"]


def _full_match(pattern: str) -> str:
    """Anchor a pattern so it must match the whole text (no trailing newline)."""
    return pattern.removesuffix("$") + r"\z"


def _is_delete():
    return F.col("operation") == F.lit("DELETE")


CUSTOMER_RULES = [
    dq.Rule("valid_id", lambda: F.col("customer_id").isNotNull(), "fail"),
    dq.Rule("valid_operation", lambda: F.col("operation").isNotNull(), "drop"),
    dq.Rule("valid_name", lambda: F.col("name").isNotNull() | _is_delete(), "warn"),
    dq.Rule("valid_address", lambda: (F.col("address").isNotNull() & F.col("city").isNotNull()
                                      & F.col("state").isNotNull() & F.col("zip_code").isNotNull())
            | _is_delete(), "warn"),
    dq.Rule("valid_email", lambda: F.col("email").rlike(_full_match(EMAIL_PATTERN)) | _is_delete(),
            "drop"),
]

ORDER_RULES = [
    dq.Rule("valid_date", lambda: F.col("order_timestamp") > F.lit(ORDER_DATE_FLOOR), "fail"),
]

CLEAN_CUSTOMER_COLUMNS = ["proc_time", "source_file", "customer_id"] + CUSTOMER_ATTRS + [
    "operation", "timestamp"]


# ------------------------------------------------------------ batch jobs

def landed(feed: DataFrame) -> DataFrame:
    """A feed table as landed rows: load time now, source file = arrival file."""
    return (feed.withColumn("proc_time", F.current_timestamp())
            .withColumnRenamed("arrival_file", "source_file"))


def orders_silver_rows(bronze: DataFrame) -> DataFrame:
    """Typed orders: epoch seconds as a UTC timestamp, source file dropped."""
    return bronze.select(epoch_seconds_to_timestamp("order_timestamp").alias("order_timestamp"),
                         "proc_time", "customer_id", "order_id", "notifications")


def checked_orders_silver(bronze: DataFrame) -> DataFrame:
    """Typed orders after the hard date rule (fails before any write)."""
    silver = orders_silver_rows(bronze)
    dq.expect_fail(silver, ORDER_RULES)
    return silver


def orders_by_date(silver: DataFrame) -> DataFrame:
    return (silver.groupBy(F.to_date("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("total_daily_orders")))


def total_orders(counts: DataFrame) -> DataFrame:
    """Daily counts of several batches as one row per day."""
    return counts.groupBy("order_date").agg(F.sum("total_daily_orders").alias("total_daily_orders"))


def clean_customers(bronze: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Validated customer changes and the rule counts (fails on a NULL id)."""
    kept, counts = dq.apply_rules(bronze, CUSTOMER_RULES)
    return kept.select(*CLEAN_CUSTOMER_COLUMNS), counts


def current_customers(clean: DataFrame) -> DataFrame:
    """Latest change per customer wins; a winning delete removes the customer."""
    return cdc.apply_changes(clean, ["customer_id"], "timestamp", _is_delete(),
                             CUSTOMER_COLUMNS, load_time="proc_time")


def state_counts(current: DataFrame) -> DataFrame:
    return (current.groupBy("state").agg(F.count(F.lit(1)).alias("customer_count"))
            .withColumn("updated_at", F.current_timestamp()))


def subscribed_emails(orders_silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with notifications exactly 'Y' and the customer's current email."""
    subscribed = orders_silver.where(F.col("notifications") == F.lit("Y"))
    return (subscribed.join(customers.select("customer_id", "email"), "customer_id")
            .select("customer_id", "order_id", "email"))


def status_silver_rows(bronze: DataFrame, cutoff: int = STATUS_CUTOFF) -> DataFrame:
    return bronze.where(F.col("status_timestamp") > F.lit(cutoff))


def email_updates(status_silver: DataFrame, subscribed: DataFrame) -> DataFrame:
    return (status_silver.join(subscribed.select("order_id", "email"), "order_id")
            .select("proc_time", "order_id", "order_status", "status_timestamp", "email"))


def latest_run_events(log: DataFrame) -> DataFrame:
    """Every event of the most recently started run.

    The latest ``create_update`` event is found by one aggregation (greatest
    timestamp, then id); its one-row result is broadcast into a semi join."""
    latest = (log.where(F.col("event_type") == "create_update")
              .agg(F.max(F.struct("timestamp", "id", F.col("origin.update_id").alias("u")))
                   .alias("m"))
              .select(F.col("m.u").alias("__update_id"))
              .where(F.col("__update_id").isNotNull()))
    return log.join(F.broadcast(latest), F.col("origin.update_id") == F.col("__update_id"),
                    "left_semi")


def median_arrival_file(feed: DataFrame) -> str:
    """The lower median of the distinct arrival file names (a distributed
    sort with an offset; one name reaches the driver)."""
    names = feed.select("arrival_file").distinct()
    n = names.count()
    return names.orderBy("arrival_file").offset((n - 1) // 2).limit(1).collect()[0][0]


def merge_customer_file(feed: DataFrame, arrival_file: str | None = None) -> DataFrame:
    """Apply one landed file of customer changes to the current customers
    with update, delete and insert in one step."""
    f = arrival_file or median_arrival_file(feed)
    before = landed(feed.where(F.col("arrival_file") < F.lit(f)))
    clean, _ = clean_customers(before)
    target = current_customers(clean).select("customer_id", *CUSTOMER_COLUMNS)
    source = feed.where(F.col("arrival_file") == F.lit(f)).drop("arrival_file").distinct()
    return tb.merge_upsert(target, source, ["customer_id"], _is_delete(), CUSTOMER_COLUMNS)


# -------------------------------------------- queries over a dataset folder

def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return files.read_table(spark, root, name)


def orders_silver(spark: SparkSession, root: str) -> DataFrame:
    return checked_orders_silver(landed(_feed(spark, root, "order_feed")))


def customers_bronze_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_customers(landed(_feed(spark, root, "customer_feed")))[0]


def customers_rules_report(spark: SparkSession, root: str) -> DataFrame:
    return dq.rule_report(landed(_feed(spark, root, "customer_feed")), CUSTOMER_RULES)


def customers_current(spark: SparkSession, root: str) -> DataFrame:
    return current_customers(customers_bronze_clean(spark, root))


def subscribed_order_emails(spark: SparkSession, root: str) -> DataFrame:
    return subscribed_emails(orders_silver(spark, root), customers_current(spark, root))


def customer_merge_batch(spark: SparkSession, root: str, arrival_file: str | None = None) -> DataFrame:
    return merge_customer_file(_feed(spark, root, "customer_feed"), arrival_file)


def run_log_latest_events(spark: SparkSession, root: str) -> DataFrame:
    return latest_run_events(_feed(spark, root, "run_log"))


# ---------------------------------------------------- incremental pipeline

class RetailFeeds:
    """The incremental pipeline over landing folders.

    ``landing`` holds one folder per feed (``orders``, ``customers``,
    ``statuses``) into which JSON files arrive; ``store`` holds the tables
    and one checkpoint per streaming table. Every ``run_*`` call processes
    what has landed since the last call and then recomputes the derived
    tables, so calls can be repeated, stopped and resumed.
    """

    def __init__(self, spark: SparkSession, landing: str, store: str,
                 max_files: int | None = None, status_cutoff: int = STATUS_CUTOFF):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.store = store.rstrip("/")
        self.max_files = max_files
        self.status_cutoff = status_cutoff

    def path(self, table: str) -> str:
        return f"{self.store}/{table}"

    def checkpoint(self, table: str) -> str:
        return f"{self.store}/_checkpoints/{table}"

    def _bronze(self, feed: str, schema, table: str) -> None:
        ingest.ingest_files(self.spark, f"{self.landing}/{feed}", schema, self.path(table),
                            self.checkpoint(table), max_files=self.max_files,
                            relative_to=self.landing)

    def _has(self, table: str) -> bool:
        return files.read_if_present(self.spark, self.path(table)) is not None

    # orders ---------------------------------------------------------
    def run_orders(self) -> DataFrame:
        self._bronze("orders", schemas.ORDER, "orders_bronze")
        daily = self.path("orders_by_date_batches")

        def to_silver(batch: DataFrame, batch_id: int) -> None:
            written = ingest.batch_output(self.path("orders_silver"), batch_id)
            dq.Counted(orders_silver_rows(batch), ORDER_RULES).rows.write.mode("overwrite").parquet(written)
            counts = orders_by_date(self.spark.read.parquet(written))
            counts.write.mode("overwrite").parquet(ingest.batch_output(daily, batch_id))

        ingest.foreach_batch(ingest.table_stream(self.spark, self.path("orders_bronze"),
                                                 max_files=self.max_files),
                             to_silver, self.checkpoint("orders_silver"))
        folding.fold_batches(self.spark, daily, total_orders)
        files.write_overwrite(folding.merged_batches(self.spark, daily, total_orders), self.path("orders_by_date"))
        return self.spark.read.parquet(self.path("orders_by_date"))

    def orders_silver(self) -> DataFrame:
        return ingest.read_batches(self.spark, self.path("orders_silver"))

    # customers ------------------------------------------------------
    def run_customers(self) -> DataFrame:
        self._bronze("customers", schemas.CUSTOMER_CHANGE, "customers_bronze")
        clean_path, rules_path = self.path("customers_bronze_clean"), self.path("customer_rules")

        def to_clean(batch: DataFrame, batch_id: int) -> None:
            counted = dq.Counted(batch, CUSTOMER_RULES)
            counted.rows.select(*CLEAN_CUSTOMER_COLUMNS).write.mode("overwrite").parquet(
                ingest.batch_output(clean_path, batch_id))
            counted.report().write.mode("overwrite").parquet(ingest.batch_output(rules_path, batch_id))

        ingest.foreach_batch(ingest.table_stream(self.spark, self.path("customers_bronze"),
                                                 max_files=self.max_files),
                             to_clean, self.checkpoint("customers_bronze_clean"))
        changes = ingest.table_stream(self.spark, clean_path)
        scdc.apply_changes_stream(changes, self.path("customers_silver"),
                                  self.checkpoint("customers_silver"), ["customer_id"],
                                  "timestamp", _is_delete(), CUSTOMER_COLUMNS,
                                  load_time="proc_time")
        current = self.customers_current()
        files.write_overwrite(state_counts(current), self.path("customer_counts_state_gold"))
        return self.spark.read.parquet(self.path("customer_counts_state_gold"))

    def customers_current(self) -> DataFrame:
        return scdc.current_table(self.spark, self.path("customers_silver"), ["customer_id"],
                                  CUSTOMER_COLUMNS, load_time="proc_time")

    def rule_counts(self) -> DataFrame:
        """Violations per rule summed over every processed batch."""
        return (ingest.read_batches(self.spark, self.path("customer_rules"))
                .groupBy("rule", "action").agg(F.sum("violations").alias("violations")))

    # statuses -------------------------------------------------------
    def run_statuses(self) -> DataFrame:
        self._bronze("statuses", schemas.STATUS, "status_bronze")
        cutoff = self.status_cutoff
        stream = ingest.table_stream(self.spark, self.path("status_bronze"), max_files=self.max_files)
        writer = (status_silver_rows(stream, cutoff).writeStream.format("parquet")
                  .option("checkpointLocation", self.checkpoint("status_silver")))
        ingest.run_to_end(ingest.start(writer, path=self.path("status_silver")))
        return self.email_updates()

    def email_updates(self) -> DataFrame:
        """Recomputed after orders and customers from their current tables."""
        subscribed = subscribed_emails(self.orders_silver(), self.customers_current())
        silver = self.spark.read.parquet(self.path("status_silver"))
        files.write_overwrite(email_updates(silver, subscribed), self.path("email_updates"))
        return self.spark.read.parquet(self.path("email_updates"))

    def run_all(self) -> None:
        self.run_orders()
        self.run_customers()
        self.run_statuses()

    def ingested_files(self) -> DataFrame:
        """Landing files each feed's ingestion has loaded, with their rows."""
        parts = []
        for feed, table in [("orders", "orders_bronze"), ("customers", "customers_bronze"),
                            ("statuses", "status_bronze")]:
            if self._has(table):
                parts.append(self.spark.read.parquet(self.path(table))
                             .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
                             .select(F.lit(feed).alias("feed"), "source_file", "rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class RetailUpdate(RetailFeeds):
    """Every retail dataset brought up to date in one update.

    New landing files are first copied to a checked area, each file once. Rules
    with the fail action are evaluated on the way, so a broken one ends the update
    before any dataset has changed. Then the jobs run in the order of the datasets
    they read, on the checked rows alone; files that land meanwhile wait for the
    next update. ``update_log`` gets one row per dataset and update."""

    def _checked(self, feed: str) -> str:
        return self.path(f"_checked/{feed}")

    def _check(self, feed: str, schema, rules: list[dq.Rule]) -> None:
        stream = ingest.file_stream(self.spark, f"{self.landing}/{feed}", schema, max_files=self.max_files)

        def copy(batch: DataFrame, batch_id: int) -> None:
            dq.Counted(batch, rules).rows.write.mode("overwrite").parquet(
                ingest.batch_output(self._checked(feed), batch_id))

        ingest.foreach_batch(ingest.with_audit(stream, self.landing), copy, self.checkpoint(f"checked_{feed}"))

    def _bronze(self, feed: str, schema, table: str) -> None:
        rows = ingest.table_stream(self.spark, self._checked(feed), max_files=self.max_files).drop("batch_id")
        writer = rows.writeStream.format("parquet").option("checkpointLocation", self.checkpoint(table))
        ingest.run_to_end(ingest.start(writer, path=self.path(table)))

    def datasets(self) -> dict[str, DataFrame]:
        """All datasets, each after those it is made from."""
        stored = lambda name: self.spark.read.parquet(self.path(name))
        return {
            "orders_bronze": stored("orders_bronze"),
            "orders_silver": self.orders_silver(),
            "orders_by_date": stored("orders_by_date"),
            "customers_bronze": stored("customers_bronze"),
            "customers_bronze_clean": ingest.read_batches(self.spark, self.path("customers_bronze_clean")),
            "customers_silver": self.customers_current(),
            "customer_counts_state_gold": stored("customer_counts_state_gold"),
            "subscribed_order_emails_v": subscribed_emails(self.orders_silver(), self.customers_current()),
            "status_bronze": stored("status_bronze"),
            "status_silver": stored("status_silver"),
            "email_updates": stored("email_updates"),
        }

    def update(self) -> DataFrame:
        """Process what has landed; (dataset, rows) of every dataset afterwards."""
        order_date = dq.Rule("valid_date", lambda: epoch_seconds_to_timestamp("order_timestamp") > F.lit(ORDER_DATE_FLOOR), "fail")
        self._check("orders", schemas.ORDER, [order_date])
        self._check("customers", schemas.CUSTOMER_CHANGE, [r for r in CUSTOMER_RULES if r.action == "fail"])
        self._check("statuses", schemas.STATUS, [])
        self.run_all()
        counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
                  for name, rows in self.datasets().items()]
        log = self.path("update_log")
        past = files.read_if_present(self.spark, log)
        number = 1 if past is None else past.agg(F.max("update")).first()[0] + 1
        (reduce(DataFrame.unionByName, counts).select(F.lit(number).cast("bigint").alias("update"), "dataset", "rows",
                                                      F.current_timestamp().alias("finished_at"))
         .coalesce(1).write.mode("append").parquet(log))
        return self.spark.read.parquet(log).where(F.col("update") == number).select("dataset", "rows")


# ------------------------------------------------- reference SQL (DuckDB)

# Reference SQL without the load-time column, which no reference can reproduce.
ORDERS_SILVER_SQL = """
SELECT make_timestamp(order_timestamp * 1000000) AS order_timestamp,
       customer_id, order_id, notifications FROM order_feed"""

_CUSTOMER_RULE_EXPRS = {
    "valid_id": "customer_id IS NOT NULL",
    "valid_operation": "operation IS NOT NULL",
    "valid_name": "name IS NOT NULL OR operation = 'DELETE'",
    "valid_address": "(address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL "
                     "AND zip_code IS NOT NULL) OR operation = 'DELETE'",
    "valid_email": "regexp_full_match(email, '([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)"
                   "\\.([a-zA-Z]{2,5})') OR operation = 'DELETE'",
}

CUSTOMERS_RULES_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, '{action}' AS action, "
    f"count(*) FILTER (WHERE NOT coalesce({expr}, false)) AS violations FROM customer_feed"
    for (name, expr), action in zip(_CUSTOMER_RULE_EXPRS.items(),
                                    ["fail", "drop", "warn", "warn", "drop"]))

_CLEAN = f"""
SELECT arrival_file AS source_file, customer_id, name, email,
       address, city, state, zip_code, operation, timestamp FROM customer_feed
WHERE coalesce({_CUSTOMER_RULE_EXPRS['valid_operation']}, false)
  AND coalesce({_CUSTOMER_RULE_EXPRS['valid_email']}, false)"""

CUSTOMERS_BRONZE_CLEAN_SQL = _CLEAN

_CURRENT = f"""
WITH c AS (SELECT DISTINCT customer_id, name, email, address, city, state, zip_code, operation,
                  timestamp FROM ({_CLEAN})),
top AS (SELECT customer_id, max(timestamp) AS ts FROM c GROUP BY customer_id),
win AS (SELECT c.* FROM c JOIN top ON c.customer_id = top.customer_id AND c.timestamp = top.ts),
dels AS (SELECT DISTINCT customer_id FROM win WHERE operation = 'DELETE')
SELECT customer_id, name, email, address, city, state, zip_code, timestamp
FROM win WHERE customer_id NOT IN (SELECT customer_id FROM dels)
QUALIFY row_number() OVER (PARTITION BY customer_id
  ORDER BY name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST,
           city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST) = 1"""

# Without the load time, which no reference can reproduce.
CUSTOMERS_CURRENT_SQL = _CURRENT

SUBSCRIBED_ORDER_EMAILS_SQL = f"""
SELECT o.customer_id, o.order_id, c.email FROM order_feed o JOIN ({_CURRENT}) c
ON o.customer_id = c.customer_id WHERE o.notifications = 'Y'"""

LATEST_RUN_EVENTS_SQL = """
SELECT * FROM run_log WHERE origin.update_id = (
  SELECT origin.update_id FROM run_log WHERE event_type = 'create_update'
  ORDER BY timestamp DESC, id DESC LIMIT 1)"""

_MEDIAN_FILE = """
SELECT f FROM (SELECT f, row_number() OVER (ORDER BY f) AS rn, count(*) OVER () AS n
               FROM (SELECT DISTINCT arrival_file AS f FROM customer_feed))
WHERE rn = (n - 1) // 2 + 1"""

_TARGET = _CURRENT.replace(
    "FROM customer_feed",
    f"FROM (SELECT * FROM customer_feed WHERE arrival_file < ({_MEDIAN_FILE})) customer_feed")

CUSTOMER_MERGE_BATCH_SQL = f"""
WITH t AS ({_TARGET}),
s AS (SELECT DISTINCT customer_id, name, email, address, city, state, zip_code, operation, timestamp
      FROM customer_feed WHERE arrival_file = ({_MEDIAN_FILE}))
SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id = t.customer_id)
UNION ALL
SELECT t.customer_id, s.name, s.email, s.address, s.city, s.state, s.zip_code, s.timestamp
FROM t JOIN s ON s.customer_id = t.customer_id WHERE NOT coalesce(s.operation = 'DELETE', false)
UNION ALL
SELECT s.customer_id, s.name, s.email, s.address, s.city, s.state, s.zip_code, s.timestamp FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.customer_id = s.customer_id)
  AND NOT coalesce(s.operation = 'DELETE', false)"""


RETAIL_FEEDS_UPDATE_SQL = f"""
WITH current AS ({_CURRENT}), subscribed AS ({SUBSCRIBED_ORDER_EMAILS_SQL}),
     statuses AS (SELECT * FROM status_feed WHERE status_timestamp > {STATUS_CUTOFF})
SELECT 'orders_bronze' AS dataset, count(*) AS rows FROM order_feed
UNION ALL SELECT 'orders_silver', count(*) FROM order_feed
UNION ALL SELECT 'orders_by_date', count(DISTINCT CAST(make_timestamp(order_timestamp * 1000000) AS DATE)) FROM order_feed
UNION ALL SELECT 'customers_bronze', count(*) FROM customer_feed
UNION ALL SELECT 'customers_bronze_clean', count(*) FROM ({_CLEAN})
UNION ALL SELECT 'customers_silver', count(*) FROM current
UNION ALL SELECT 'customer_counts_state_gold', count(*) FROM (SELECT DISTINCT state FROM current)
UNION ALL SELECT 'subscribed_order_emails_v', count(*) FROM subscribed
UNION ALL SELECT 'status_bronze', count(*) FROM status_feed
UNION ALL SELECT 'status_silver', count(*) FROM statuses
UNION ALL SELECT 'email_updates', count(*) FROM statuses JOIN subscribed USING (order_id)"""
