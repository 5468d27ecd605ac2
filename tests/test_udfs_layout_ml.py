import random

from pyspark.sql import functions as F

from tarn.functions import udfs
from tarn.operators import layout
from tarn.session import work_dir

from sorted_rows import rows


def test_three_hour_functions_agree(spark):
    names = udfs.register_hour_functions(spark)
    spark.createDataFrame([(t,) for t in ["0", "59", "837", "0837", "2359", "5", "abc", "8.5"]],
                          "t string").createOrReplaceTempView("hhmm")
    got = spark.sql(f"SELECT t, {names['sql']}(t) s, {names['text']}(t) x, {names['batch']}(t) b "
                    "FROM hhmm").collect()
    for r in got:
        assert r.s == r.b and (r.x is None if r.s is None else int(r.x) == r.s)
    assert {r.t: r.s for r in got}["0837"] == 8
    assert {r.t: r.x for r in got}["2359"] == "23"


def test_airport_label_function_visible_to_new_sessions(spark):
    fn = udfs.create_airport_label_function(spark)
    other = spark.newSession()
    got = other.sql(f"SELECT {fn}('Kerker', true), {fn}('Kerker', NULL), {fn}(NULL, true)").collect()[0]
    assert tuple(got) == ("Hub: Kerker", "Airport: Kerker", None)


def test_compaction_keeps_rows_and_merges_files(spark):
    base = work_dir(spark, "t_compact")
    df = spark.range(5000).withColumn("s", F.col("id").cast("string"))
    df.repartition(40).write.parquet(f"{base}/small")
    out = layout.compact_files(spark, f"{base}/small", f"{base}/big", target_bytes=1 << 30)
    assert layout.path_file_count(spark, f"{base}/big") == 1
    assert rows(out) == rows(df)


def test_zorder_keeps_rows_and_narrows_file_ranges(spark):
    base = work_dir(spark, "t_zorder")
    rnd = random.Random(3)
    data = [(rnd.choice(["hub"] * 5 + [f"a{i}" for i in range(20)]), rnd.randint(-50, 500))
            for _ in range(4000)]
    df = spark.createDataFrame(data, "name string, delay int")
    layout.write_clustered(df, ["name", "delay"], 8, base)
    out = spark.read.parquet(base)
    assert rows(out) == rows(df)
    per_file = (out.groupBy(F.input_file_name().alias("f"))
                .agg((F.max("delay") - F.min("delay")).alias("span")).collect())
    assert len(per_file) == 8
    assert sum(r.span for r in per_file) / len(per_file) < 0.8 * 550


def test_clustered_files_hold_no_more_rows_than_a_task_sorts(spark, monkeypatch):
    monkeypatch.setattr(layout, "SORTED_ROWS", 500)
    base = work_dir(spark, "t_zorder_rows")
    layout.write_clustered(spark.range(4000).select((F.col("id") % 997).alias("delay")), ["delay"], 1, base)
    sizes = [r["count"] for r in spark.read.parquet(base).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) == 8 and max(sizes) < 1000
