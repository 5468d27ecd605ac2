"""Message relays, stored rules, malformed JSON and file layouts, on rows made
up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from sorted_rows import rows
from tarn.functions.json import valid_json
from tarn.operators import measure
from tarn.plans import click_streams, flight_layouts, flight_streams, reports
from tarn.plans.flights import flights
from tarn.session import work_dir
from tarn.streaming import ingest, messages

# Text after a complete JSON value, in several deliberately broken forms.
BROKEN = ["{} x", "{}}", "{},{}", "{}],[{}", "[{}", '{"a": ', "", "{", "{} {}"]


def _with(event, tail=""):
    return json.dumps(event) + tail


def test_text_after_a_json_value_makes_it_invalid(spark):
    good = ["{}", ' {"a": [1, {"b": "]}"}]} ', "[1]", "7", '"x"', "null"]
    df = spark.createDataFrame([(t,) for t in good + BROKEN + [None]], "t string")
    assert [r.t for r in df.where(valid_json("t").isNotNull()).collect()] == good


def test_quarantine_names_the_broken_rules(spark):
    base = work_dir(spark, "t_quarantine")
    event = {"user_id": "u", "event_timestamp": 1_700_000_000_000_000}
    bodies = [_with(event), _with(event | {"user_id": None}), _with(event | {"event_timestamp": 5}), _with(event, "}"), None]
    batch = spark.createDataFrame([("t", 0, k, b and bytearray(b.encode())) for k, b in enumerate(bodies)],
                                  "topic string, partition int, offset bigint, value binary")
    table = click_streams.EventTable(spark, base)
    for _ in range(2):  # the second delivery brings copies only
        batch.write.mode("append").parquet(f"{base}/bus")
        found = click_streams.EventTable(spark, base).load(f"{base}/bus")
    both = ["event_date_from_2020", "user_id_not_null"]
    assert rows(found, "offset", "broken_rules") == [(1, both[1:]), (2, both[:1]), (3, both), (4, both)]
    assert spark.read.parquet(table.events).count() == 1


def test_relayed_rows_keep_their_exact_values(spark):
    base = work_dir(spark, "t_relay")
    schema = "a string, b float, c smallint, d int"
    data = [(' "Zürich"\n\\ ', 0.1, 1, None), ("", 33.640445709228516, None, 3), (None, None, None, None), ("x", -1e-20, 2, 4), ("x", -1e-20, 2, 4)]
    sent = spark.createDataFrame(data, schema)
    bus = ("text", {"path": f"{base}/bus"})
    for part in (sent.limit(2), sent.subtract(sent.limit(2)).union(sent.where("d = 4").limit(1))):
        part.write.mode("append").parquet(f"{base}/source")
        relay = messages.Relay(spark, base, bus, bus)
        relay.publish(ingest.table_stream(spark, f"{base}/source"))
        relay.land()
    assert rows(relay.decoded(sent.schema)) == rows(sent)
    assert relay.delivery(sent).first().matched and not relay.delivery(sent.limit(1)).first().matched


def test_published_bodies_are_the_flights(spark, data_root):
    root = f"{data_root}/sf0.001"
    table = flights(spark, root)
    read = flight_streams.publish_flight_messages(spark, root, partitions=3).select(F.from_json("body", table.schema).alias("f"))
    assert rows(read.select("f.*")) == rows(table)


def test_messages_are_spread_without_moving_rows(spark):
    base = work_dir(spark, "t_spread")
    spark.range(200, numPartitions=2).write.parquet(f"{base}/source")
    with measure.event_log(spark, f"{base}/events"):
        messages.publish_messages(ingest.table_stream(spark, f"{base}/source"), f"{base}/sink", f"{base}/_checkpoints", partitions=5)
    assert spark.read.text(f"{base}/sink").select("partition").distinct().count() == 5
    assert messages.read_messages(spark, f"{base}/sink").distinct().count() == 200
    plans = spark.read.text(f"{base}/events").where("value like '%physicalPlanDescription%'")
    assert plans.count() and plans.where("value like '%Exchange%'").isEmpty()


def test_layouts_give_equal_answers_for_different_bytes(spark, data_root):
    found = flight_layouts.compare_layouts(spark, f"{data_root}/sf0.01").collect()
    assert len(found) == 24
    assert len({(r.report, r.result_rows, r.total) for r in found}) == 6
    read = {(r.layout, r.report): r.bytes_read for r in found}
    assert all(read["csv", f"q{k}"] > read["parquet", f"q{k}"] > 0 for k in range(1, 7))
    assert read["partitioned", "q5"] < read["parquet", "q5"]


def test_stored_flights_by_day_and_their_stamps(spark, data_root):
    root = f"{data_root}/sf0.001"
    table = flights(spark, root)
    days = table.groupBy(*reports.DATE).count()
    listed = reports.flights_file_inventory(spark, root)
    assert rows(listed, *reports.DATE, "rows") == rows(days)
    assert listed.where("files < 1 or bytes < 1").isEmpty()
    stamped = reports.flights_enriched(spark, root, "t_flights_enriched")
    assert rows(stamped.select(*table.columns)) == rows(table)
    assert stamped.select("ingestiontime", "user").distinct().count() == 1
