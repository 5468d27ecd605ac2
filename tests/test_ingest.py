from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.operators import relational as rel
from tarn.session import work_dir
from tarn.sources import schemas
from tarn.streaming import evolving, ingest
from tarn.streaming.aggregates import running_mean

from sorted_rows import rows


DEVICE = StructType(schemas.DEVICE_LINE.fields[:4])  # all but the firmware


def test_values_that_fit_no_column_are_rescued(spark):
    # Made-up and partly broken device records for the test.
    cases = {
        '{"device_id": 1, "heartrate": 60, "time": null}': (1, 60.0, None),
        '{"device_id": 1.5, "heartrate": "60", "HeartRate": 61.5}':
            (None, None, '{"HeartRate":61.5,"device_id":1.5,"heartrate":"60"}'),
        '{"device_id": 1, "firmware": {"major": 2}}': (1, None, '{"firmware":{"major":2}}'),
        '{"device_id": 1} tail': (None, None, '{"device_id": 1} tail'),
        '{"device_id": 1},{"device_id": 2}': (None, None, '{"device_id": 1},{"device_id": 2}'),
        '{"device_id": 1, "hea': (None, None, '{"device_id": 1, "hea'),
        '[1]': (None, None, '[1]'),
        '': (None, None, ''),
    }
    lines = spark.createDataFrame([(c, c) for c in cases], "text string, value string")
    got = {r.text: (r.device_id, r.heartrate, r._rescued_data)
           for r in evolving.typed_records(lines, DEVICE).collect()}
    assert got == cases


def test_new_fields_become_columns_in_the_load_that_meets_them(spark):
    base = work_dir(spark, "t_evolve")
    args = (spark, f"{base}/landing", f"{base}/table", f"{base}/checkpoint", DEVICE, ["device_id", "heartrate"])
    spark.createDataFrame([('{"device_id": 1}',)], "value string").write.text(f"{base}/landing/a")
    assert evolving.load_lines(*args).columns == ["source_file", "device_id", "heartrate", "_rescued_data"]
    spark.createDataFrame([('{"device_id": 2, "battery": 9}',)], "value string").write.text(f"{base}/landing/b")
    assert rows(evolving.load_lines(*args), "device_id", "battery") == [(1, None), (2, 9)]
    assert evolving.load_lines(*args).count() == 2


def test_file_ingestion_loads_each_file_once(spark):
    base = work_dir(spark, "t_ingest")
    landing = f"{base}/landing"
    spark.createDataFrame([(1, 7, 1690000000, "Y")], schemas.ORDER).write.json(f"{landing}/a")
    args = (spark, landing, schemas.ORDER, f"{base}/bronze", f"{base}/ck")
    ingest.ingest_files(*args)
    ingest.ingest_files(*args)
    spark.createDataFrame([(2, 7, 1690000001, None)], schemas.ORDER).write.json(f"{landing}/b")
    ingest.ingest_files(*args)
    out = spark.read.parquet(f"{base}/bronze")
    assert sorted(r.order_id for r in out.collect()) == [1, 2]
    assert out.where(F.col("source_file").startswith("a/")).count() == 1


def test_many_landed_files_are_looked_up_by_few_tasks(spark):
    base = work_dir(spark, "t_many")
    spark.range(80).selectExpr("id AS order_id").repartition(80, "order_id").write.option("maxRecordsPerFile", 1).json(f"{base}/landing")
    query = ingest.ingest_files(spark, f"{base}/landing", schemas.ORDER, f"{base}/bronze", f"{base}/ck")
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) < 40
    assert spark.read.parquet(f"{base}/bronze").count() == 80


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([("12", None, "M"), ("x", "T", "3")], "a string, b string, c string")
    assert rows(rel.cast_columns(df, {"a": "int"}), "a") == sorted([(12,), (None,)], key=repr)
    assert rows(rel.fill_missing(df, {"b": "0"}), "b") == [("0",), ("T",)]
    assert rows(rel.replace_sentinels(df, {"c": {"M": "0.005"}}), "c") == [("0.005",), ("3",)]
    assert rel.drop_missing(df, ["b"]).count() == 1


def test_running_mean_adds_up_batches_without_state_partitions(spark):
    base = work_dir(spark, "running_mean")
    schema = "k string, x int"
    for batch in ([("a", 1), ("a", None), (None, 4)], [("a", 4), ("b", None), (None, 0)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
        query = running_mean(ingest.table_stream(spark, f"{base}/in", max_files=1), ["k"], "x", f"{base}/out", f"{base}/checkpoint")
        assert query.lastProgress.stateOperators == []
    assert rows(spark.read.parquet(f"{base}/out")) == sorted([("a", 2.5), ("b", None), (None, 2.0)], key=repr)
