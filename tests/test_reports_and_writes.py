"""Reports, exact ROC area and table writes on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from sorted_rows import rows
from tarn.operators import relational as rel
from tarn.plans import flights as fl
from tarn.plans import reports
from tarn.sources import files


def test_customer_versions_do_not_overlap(spark, tmp_path):
    fields = "customer_id bigint, name string, email string, address string, city string, state string, zip_code string, operation string, timestamp bigint, arrival_file string"
    change = lambda i, name, op, t: (i, name, f"{name}@mail.test" if name else None, "1 Way", "C", "S", "01", op, t, "f")
    feed = [change(1, "ann", "NEW", 10), change(1, "ann", "NEW", 10), change(1, "anna", "UPDATE", 20), change(1, None, "DELETE", 30),
            change(1, "ann", "NEW", 40), change(2, "bob", "NEW", 5), change(2, None, "DELETE", 5)]
    spark.createDataFrame(feed, fields).write.parquet(f"{tmp_path}/customer_feed.parquet")
    got = reports.customers_history(spark, str(tmp_path))
    assert rows(got, "customer_id", "name", "valid_from", "valid_to") == sorted(
        [(1, "ann", 10, 20), (1, "anna", 20, 30), (1, "ann", 40, None)], key=repr)


def test_deliveries_count_once(spark, tmp_path):
    spark.createDataFrame([(1, 0), (1, 0), (2, 3600), (3, 90000)], "order_id bigint, order_timestamp bigint").write.parquet(
        f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([(1, "delivered", 7200), (1, "delivered", 9000), (2, "placed", 4000), (9, "delivered", 1)],
                          "order_id bigint, order_status string, status_timestamp bigint").write.parquet(f"{tmp_path}/status_feed.parquet")
    got = {str(r.order_date): (r.orders, r.delivered, r.avg_hours) for r in reports.order_delivery_times(spark, str(tmp_path)).collect()}
    assert got == {"1970-01-01": (2, 1, 2.0), "1970-01-02": (1, 0, None)}


def test_grid_takes_any_number_of_values(spark):
    df = spark.range(12_000).select(F.col("id").cast("string").alias("carrier"), (F.col("id") % 3).alias("month"))
    got = rel.dense_grid_counts(df, ["month"], "carrier", "n").agg(F.count("*"), F.sum("n")).first()
    assert tuple(got) == (36_000, 12_000)


def test_exported_text_keeps_spaces(spark, tmp_path):
    files.csv_sink(spark.createDataFrame([(" AB ", 1)], "a string, b int"), str(tmp_path / "c"))
    assert files.csv_scan(spark, str(tmp_path / "c")).first().a == " AB "


def test_partitioned_load_keeps_all_rows(spark, data_root):
    root = f"{data_root}/sf0.001"
    loaded, raw = fl.flights_bronze_load(spark, root, partitioned=True), fl.flights(spark, root)
    assert loaded.schema.simpleString() == raw.schema.simpleString()
    assert loaded.exceptAll(raw).count() == raw.exceptAll(loaded).count() == 0
