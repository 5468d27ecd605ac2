from pyspark.sql import functions as F

from tarn.operators import relational as rel

from sorted_rows import rows


def test_set_operations_treat_nulls_as_equal(spark):
    a = spark.createDataFrame([("x",), ("y",), (None,), ("y",)], "c string")
    b = spark.createDataFrame([("y",), (None,), ("z",)], "c string")
    assert rows(rel.set_minus(a, b)) == [("x",)]
    assert rows(rel.set_intersect(a, b)) == sorted([("y",), (None,)], key=repr)
    assert rows(rel.set_union(a, b)) == sorted([("x",), ("y",), ("z",), (None,)], key=repr)


def test_dense_grid_fills_zeros(spark):
    df = spark.createDataFrame([("A", 2024, 1), ("A", 2024, 1), ("B", 2024, 2), (None, 2025, 1)],
                               "Carrier string, Year int, Month int")
    got = rows(rel.dense_grid_counts(df, ["Year", "Month"], "Carrier", "flights"))
    assert got == sorted([("A", 2024, 1, 2), ("A", 2024, 2, 0), ("A", 2025, 1, 0),
                          ("B", 2024, 1, 0), ("B", 2024, 2, 1), ("B", 2025, 1, 0)], key=repr)


def test_null_percentage_and_empty_input(spark):
    df = spark.createDataFrame([(1,), (None,), (0,), (None,)], "x int")
    assert rel.null_percentage(df, "x").collect()[0][0] == 50.0
    assert rel.null_percentage(df.limit(0), "x").collect()[0][0] is None


def test_top_k_breaks_ties_and_puts_null_last(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), (None, 5), ("c", None)], "k string, v bigint")
    out = rel.top_k(df, [F.desc_nulls_last("v"), F.asc_nulls_last("k")], 3).collect()
    assert [r.k for r in out] == [None, "a", "b"]


def test_profile_counts_and_quartiles(spark):
    df = spark.createDataFrame([(i, None if i % 4 == 0 else f"s{i % 3}") for i in range(1, 101)],
                               "n int, t string")
    prof = {r["column"]: r for r in rel.profile(df).collect()}
    assert prof["n"]["count"] == 100 and prof["n"]["nulls"] == 0
    assert prof["n"]["min"] == "1" and prof["n"]["max"] == "100"
    assert abs(prof["n"]["p50"] - 50) <= 1 and prof["n"]["mean"] == 50.5
    assert prof["t"]["nulls"] == 25 and prof["t"]["distinct"] == 3 and prof["t"]["mean"] is None
