import pytest
from pyspark.sql import functions as F

from tarn.operators import quality as dq
from tarn.plans import retail as rt
from tarn.session import work_dir
from tarn.streaming import cdc as scdc
from tarn.streaming import ingest


COLS = "customer_id bigint, name string, email string, address string, city string, " \
       "state string, zip_code string, operation string, timestamp bigint, source_file string"

# Customer changes below are made up for the test.
FEED = [
    (1, "Ann", "ann@x.io", "1 St", "A", "CA", "01234", "NEW", 10, "f1"),
    (1, "Ann", "ann@x.io", "2 St", "A", "CA", "01234", "UPDATE", 20, "f3"),   # wins
    (1, "Ann", "ann@x.io", "0 St", "A", "CA", "01234", "UPDATE", 15, "f4"),   # late, older
    (2, "Bob", "bob@x.io", "3 St", "B", "TX", "55555", "UPDATE", 5, "f1"),    # update, no insert
    (3, None, None, None, None, None, None, "DELETE", 30, "f2"),              # delete unseen key
    (3, "Cy", "cy@x.io", "4 St", "C", "NY", "10001", "NEW", 25, "f3"),        # older insert
    (4, "Di", "di@x.io", "5 St", "D", "OH", "44444", "NEW", 1, "f1"),
    (4, None, None, None, None, None, None, "DELETE", 2, "f2"),
    (4, "Di", "di@x.io", "6 St", "D", "OH", "44444", "NEW", 3, "f3"),         # re-insert
    (5, "Ed", "ed@x.io", "7 St", "E", "WA", "98000", "UPDATE", 9, "f1"),
    (5, None, None, None, None, None, None, "DELETE", 9, "f2"),               # tie: delete wins
    (6, "Fay", "fay@x.io", "8 St", "F", "CA", "90000", "NEW", 1, "f1"),
    (6, "Fay", "fay@x.io", "8 St", "F", "CA", "90000", "NEW", 1, "f1"),       # repeated row
    (7, "Gil", "gil@x.travel", "9 St", "G", "CA", "90000", "NEW", 1, "f1"),   # six-letter suffix
    (8, "Hal", " hal@x.io", "9 St", "G", "CA", "90000", "NEW", 1, "f1"),      # leading space
    (9, "Ivy", "ivy@x.io", None, "I", "CA", "90000", None, 1, "f1"),          # no operation
]

EXPECTED = {1: "2 St", 2: "3 St", 4: "6 St", 6: "8 St"}


def _landed(spark, data=FEED):
    return spark.createDataFrame(data, COLS).withColumn("proc_time", F.current_timestamp())


def test_rule_report_counts_before_drop(spark):
    report = {r.rule: (r.action, r.violations) for r in dq.rule_report(_landed(spark), rt.CUSTOMER_RULES).collect()}
    assert report == {"valid_id": ("fail", 0), "valid_operation": ("drop", 1),
                      "valid_name": ("warn", 0), "valid_address": ("warn", 1),
                      "valid_email": ("drop", 2)}


def test_null_id_fails_before_anything(spark):
    bad = FEED + [(None, "X", "x@x.io", "1", "c", "s", "z", "NEW", 1, "f9")]
    with pytest.raises(dq.ExpectationFailed):
        rt.clean_customers(_landed(spark, bad))


def test_current_customers_batch(spark):
    clean, _ = rt.clean_customers(_landed(spark))
    cur = rt.current_customers(clean)
    assert {r.customer_id: r.address for r in cur.collect()} == EXPECTED


def test_stream_with_restarts_and_replay_equals_batch(spark):
    base = work_dir(spark, "t_cdc_stream")
    clean, _ = rt.clean_customers(_landed(spark))
    clean = clean.withColumn("proc_time", F.current_timestamp())
    src, state = f"{base}/changes", f"{base}/state"
    # Batches arrive out of order (newest file first) and one is delivered twice.
    for f in ["f3", "f4", "f2", "f2", "f1"]:
        clean.where(F.col("source_file") == f).write.mode("append").parquet(src)
        scdc.apply_changes_stream(ingest.table_stream(spark, src), state, f"{base}/ck",
                                  ["customer_id"], "timestamp", F.col("operation") == "DELETE",
                                  rt.CUSTOMER_COLUMNS, load_time="proc_time")
    cur = scdc.current_table(spark, state, ["customer_id"], rt.CUSTOMER_COLUMNS, "proc_time")
    assert {r.customer_id: r.address for r in cur.collect()} == EXPECTED


def test_latest_run_events(spark):
    log = spark.createDataFrame(
        [("a", "2023-05-01 10:00:00", "create_update", "u1"), ("b", "2023-05-01 10:01:00", "flow_progress", "u1"),
         ("c", "2023-05-02 10:00:00", "create_update", "u2"), ("d", "2023-05-02 10:05:00", "flow_progress", "u2"),
         ("e", "2023-05-02 10:06:00", "flow_progress", None)],
        "id string, ts string, event_type string, u string").select(
        "id", F.col("ts").cast("timestamp").alias("timestamp"), "event_type",
        F.struct(F.col("u").alias("update_id")).alias("origin"))
    assert sorted(r.id for r in rt.latest_run_events(log).collect()) == ["c", "d"]
