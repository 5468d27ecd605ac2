"""Incremental feeds on files made up for the tests."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sorted_rows import rows
from tarn.operators import quality as dq
from tarn.plans.retail import RetailFeeds, RetailUpdate
from tarn.session import work_dir
from tarn.sources import schemas
from tarn.streaming import folding, ingest

DAY = 86_400
START = 1_690_000_000


def _land(spark, base, feed, name, values, schema):
    """One made-up landing file."""
    spark.createDataFrame(values, schema).coalesce(1).write.json(f"{base}/landing/{feed}/{name}")


def _order(number, day):
    return (number, number, START + day * DAY, "Y")


def _customer(number, state="CA"):
    return (number, "Ann", "ann@mail.test", "1 St", "A", state, "01234", "NEW", START)


def test_daily_counts_grow_by_new_orders_only(spark):
    base = work_dir(spark, "t_daily")
    feeds = lambda: RetailFeeds(spark, f"{base}/landing", f"{base}/store")
    _land(spark, base, "orders", "a", [_order(1, 0), _order(1, 0), _order(2, 1)], schemas.ORDER)
    assert [r[1] for r in rows(feeds().run_orders())] == [2, 1]

    # Orders that were counted are not read again: without them, the counts still grow.
    counted = f"{base}/store/orders_silver/batch_id=0"
    spark.createDataFrame([], spark.read.parquet(counted).schema).write.mode("overwrite").parquet(counted)
    _land(spark, base, "orders", "b", [_order(3, 0)], schemas.ORDER)
    assert [r[1] for r in rows(feeds().run_orders())] == [3, 1]

    # An order before the date rule's floor fails the run and changes no count.
    _land(spark, base, "orders", "c", [_order(4, 0), (5, 5, 10, "Y")], schemas.ORDER)
    with pytest.raises(StreamingQueryException, match="valid_date"):
        feeds().run_orders()
    assert [r[1] for r in rows(spark.read.parquet(f"{base}/store/orders_by_date"))] == [3, 1]


def test_a_batch_delivered_again_counts_once(spark):
    path = work_dir(spark, "t_folding")
    total = lambda counts: counts.groupBy("day").agg(F.sum("n").alias("n"))
    write = lambda batch, n: spark.createDataFrame([("mon", n)], "day string, n bigint").write.mode("overwrite").parquet(
        ingest.batch_output(path, batch))
    write(0, 1)
    write(1, 2)
    write(1, 2)
    folding.fold_batches(spark, path, total, before=1)
    assert rows(folding.merged_batches(spark, path, total)) == [("mon", 3)]
    folding.fold_batches(spark, path, total)
    folding.fold_batches(spark, path, total)
    write(2, 4)
    assert rows(folding.merged_batches(spark, path, total)) == [("mon", 7)]


def test_an_update_publishes_all_datasets_or_none(spark):
    base = work_dir(spark, "t_update")
    update = lambda: dict(rows(RetailUpdate(spark, f"{base}/landing", f"{base}/store").update()))
    _land(spark, base, "orders", "a", [_order(1, 0), _order(2, 1)], schemas.ORDER)
    _land(spark, base, "customers", "a", [_customer(1), _customer(2, "TX")], schemas.CUSTOMER_CHANGE)
    _land(spark, base, "statuses", "a", [(1, "placed", START + 10 * 365 * DAY), (1, "placed", 5)], schemas.STATUS)
    first = update()
    assert len(first) == 11 and first["email_updates"] == 1 and first["status_silver"] == 1
    assert update() == first

    # A customer without an id ends the update, although its orders are sound.
    _land(spark, base, "orders", "b", [_order(3, 5)], schemas.ORDER)
    _land(spark, base, "customers", "b", [_customer(3), _customer(None)], schemas.CUSTOMER_CHANGE)
    with pytest.raises(StreamingQueryException, match="valid_id"):
        update()
    now = RetailUpdate(spark, f"{base}/landing", f"{base}/store").datasets()
    assert {name: table.count() for name, table in now.items()} == first
    assert spark.read.parquet(f"{base}/store/update_log").count() == 22


def test_violations_are_counted_while_rows_are_written(spark, tmp_path):
    rules = [dq.Rule("has_a", lambda: F.col("a").isNotNull(), "warn"), dq.Rule("b_positive", lambda: F.col("b") > 0, "drop")]
    df = spark.createDataFrame([(1, 1), (None, 2), (None, -1), (4, None)], "a int, b int")
    counted = dq.Counted(df, rules)
    counted.rows.select("b").write.parquet(str(tmp_path / "kept"))
    assert rows(spark.read.parquet(str(tmp_path / "kept"))) == [(1,), (2,)]
    assert rows(counted.report()) == rows(dq.rule_report(df, rules))


def test_files_that_landed_again_are_compared_as_bags(spark):
    loaded = [("same", 1, None), ("same", 2, "x"), ("fixed", 1, "old"), ("fixed", 1, "old"), ("fixed", 2, "x"), ("gone", 1, "x")]
    landed = [("same", 2, "x"), ("same", 1, None), ("fixed", 1, "old"), ("fixed", 1, "new"), ("fixed", 2, "x"), ("fixed", 3, None)]
    table = lambda data: spark.createDataFrame(data, "source_file string, id int, name string")
    assert rows(ingest.relanded_files(table(loaded), table(landed))) == [("fixed", 3, 4, 2, 1), ("gone", 1, 0, 0, 1)]


def test_a_running_stream_takes_files_as_they_arrive(spark):
    base = work_dir(spark, "t_interval")
    start = lambda: ingest.ingest_files(spark, f"{base}/landing/orders", schemas.ORDER, f"{base}/bronze", f"{base}/ck",
                                        trigger="interval", interval="1 second")
    loaded = lambda: sorted(r.order_id for r in spark.read.parquet(f"{base}/bronze").collect())
    _land(spark, base, "orders", "a", [_order(1, 0)], schemas.ORDER)
    query = start()
    query.processAllAvailable()
    assert loaded() == [1]
    _land(spark, base, "orders", "b", [_order(2, 0)], schemas.ORDER)
    query.processAllAvailable()
    assert query.isActive and loaded() == [1, 2]
    query.stop()
    _land(spark, base, "orders", "c", [_order(3, 0)], schemas.ORDER)
    query = start()
    query.processAllAvailable()
    query.stop()
    assert loaded() == [1, 2, 3]
