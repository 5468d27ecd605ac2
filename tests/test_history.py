import datetime

import pytest
from pyspark.sql import functions as F

from tarn.operators import measure
from tarn.operators.history import VersionNotFound, begin, load, topped_up
from tarn.session import setting, work_dir

from sorted_rows import rows

DATA = [("KM", 1), ("KM", 1), ("AA", None), (None, 2), ("KM", None)]
NOW = datetime.timedelta(0)


def _start(spark):
    return begin(spark.createDataFrame(DATA, "c string, x int"))


def _renamed(table):
    return table.update({"c": F.lit("KM-01")}, F.col("c") == "KM")


@pytest.fixture(scope="module")
def table(spark):
    """Four versions, each stored by itself."""
    t = _start(spark).store(work_dir(spark, "t0"))
    t = _renamed(t).store(work_dir(spark, "t1"))
    t = t.delete(F.col("c") == "KM-01").store(work_dir(spark, "t2"))
    return t.restore(1).store(work_dir(spark, "t3"))


def test_versions_are_exact_multisets(table):
    v1 = sorted([("KM-01" if c == "KM" else c, x) for c, x in DATA], key=repr)
    assert rows(table.read(0)) == sorted(DATA, key=repr)
    assert rows(table.read(1)) == rows(table.read(3)) == rows(table.read()) == v1
    assert rows(table.read(2)) == [r for r in v1 if r[0] != "KM-01"]
    with pytest.raises(VersionNotFound):
        table.read(7)


def test_changes_stored_together_equal_single_ones(spark, table):
    path = work_dir(spark, "together")
    _renamed(_start(spark)).delete(F.col("c") == "KM-01").restore(1).store(path)
    again = load(spark, path)
    assert rows(again.rows) == rows(table.rows)
    assert [v[0] for v in again.versions] == [0, 1, 2, 3] and again.versions[0][1] <= again.versions[3][1]


def test_restoring_the_first_version_takes_out_what_came_later(table):
    back = table.restore(0)
    assert rows(back.read()) == sorted(DATA, key=repr) and rows(back.read(3)) == rows(table.read(3))


def test_summary_counts(table):
    found = [(r.version, r.operation, r.rows_added, r.rows_removed) for r in table.summary().collect()]
    assert found == [(0, "WRITE", 5, 0), (1, "UPDATE", 3, 3), (2, "DELETE", 0, 3), (3, "RESTORE", 3, 0)]


def test_expiry_needs_an_override_and_keeps_the_current_rows(spark, table):
    with pytest.raises(ValueError):
        table.expire(NOW)
    assert table.retained() == [0, 1, 2, 3] and table.retained(NOW, True) == [3]
    left = table.expire(NOW, True).store(work_dir(spark, "expired"))
    with pytest.raises(VersionNotFound):
        left.read(1)
    assert rows(left.read()) == rows(table.read()) and left.rows.count() == 5


def test_branch_is_isolated_and_keeps_its_version_from_expiry(table):
    branch = table.branch(1).delete(F.col("c") == "KM-01")
    assert rows(branch.read()) == rows(table.read(2)) and rows(branch.read(1)) == rows(table.read(1))
    assert len(rows(table.read())) == 5
    left = table.expire(NOW, True, keep=[1])
    assert [v[0] for v in left.versions] == [1, 3] and rows(left.read(1)) == rows(table.read(1))


def test_copy_takes_later_changes_and_keeps_its_own(spark, table):
    own = spark.createDataFrame([("own", 9), ("KM", 1)], "c string, x int")
    found = topped_up(table.read(0).union(own), table, 0)
    assert rows(found) == sorted([*rows(table.read()), ("own", 9), ("KM", 1)], key=repr)


def test_top_up_leaves_rows_that_stay_in_place(spark):
    """However many rows went, the copy's other rows are neither shuffled nor sorted for a join."""
    begun = begin(spark.range(3000).withColumn("name", F.when(F.col("id") % 2 == 0, F.lit("a")))).store(work_dir(spark, "t_many"))
    source = begun.delete(F.col("id") % 3 == 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        found = topped_up(begun.read(), source, 0)
        assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
        assert rows(found) == rows(source.read())


def test_empty_tables_and_taken_names(spark):
    empty = _renamed(begin(spark.createDataFrame([], "c string, x int"))).store(work_dir(spark, "empty"))
    assert rows(empty.read()) == [] and [r.rows_added for r in empty.summary().collect()] == [0, 0]
    with pytest.raises(ValueError):
        begin(spark.createDataFrame([(1,)], "valid_from int"))


def test_storing_versions_sorts_no_rows(spark):
    """A sort of all rows by version would spill to disk on a large table."""
    base = work_dir(spark, "t_unsorted")
    table = begin(spark.range(100).withColumn("name", F.lit("a"))).delete(F.col("id") % 3 == 0)
    with measure.event_log(spark, f"{base}/events"):
        stored = table.store(f"{base}/table")
    plans = spark.read.text(f"{base}/events").where("value like '%physicalPlanDescription%' and value like '%valid_to%'")
    assert plans.count() and plans.where("value like '%Sort%'").isEmpty()
    assert stored.read().count() == 66 and stored.read(0).count() == 100
