"""Upkeep of the flight table: versions, history, copies, overwrites, layout.

The history scenario is the one a data team runs when fixing a carrier code:
version 0 loads the flights, version 1 renames carrier ``KM`` to ``KM-01``,
version 2 deletes the renamed rows and version 3 restores version 1. Each job
works on its own table under the session's shared work area.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import layout
from tarn.operators import tables as tb
from tarn.operators.history import History, begin, topped_up
from tarn.session import work_dir
from tarn.sources import files, schemas

OLD_CARRIER, NEW_CARRIER = "KM", "KM-01"


def flights(spark: SparkSession, root: str) -> DataFrame:
    return files.read_table(spark, root, "flights")


def carrier_fix(spark: SparkSession, root: str, upto: int = 3) -> History:
    """The flight table with versions 0..``upto`` of the carrier fix."""
    renamed, new_code = {"Carrier": F.lit(NEW_CARRIER)}, F.col("Carrier") == NEW_CARRIER
    table = begin(flights(spark, root))
    if upto >= 1:
        table = table.update(renamed, F.col("Carrier") == OLD_CARRIER)
    if upto >= 2:
        table = table.delete(new_code)
    if upto >= 3:
        table = table.restore(1)
    return table.store(work_dir(spark, "flights_versioned"))


def flights_version_as_of(spark: SparkSession, root: str, v: int = 1) -> DataFrame:
    """The flight table as it stood at version ``v`` of the history."""
    return carrier_fix(spark, root).read(v)


def flights_update_carrier(spark: SparkSession, root: str, old: str = OLD_CARRIER,
                           new: str = NEW_CARRIER) -> DataFrame:
    """Rename one carrier code, recorded as a new version."""
    table = begin(flights(spark, root)).update({"Carrier": F.lit(new)}, F.col("Carrier") == old)
    return table.store(work_dir(spark, "flights_updated")).read()


def flights_delete_carrier(spark: SparkSession, root: str, carrier: str = OLD_CARRIER) -> DataFrame:
    """Remove one carrier's flights, recorded as a new version."""
    table = begin(flights(spark, root)).delete(F.col("Carrier") == carrier)
    return table.store(work_dir(spark, "flights_deleted")).read()


def flights_restore_version(spark: SparkSession, root: str, v: int = 1) -> DataFrame:
    """After versions 0-2, make version ``v`` current again as version 3."""
    return carrier_fix(spark, root, upto=2).restore(v).store(work_dir(spark, "flights_restored")).read()


def flights_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Operation and rows added and removed for each version."""
    return carrier_fix(spark, root).summary()


def flights_expire_history(spark: SparkSession, root: str,
                           retain: datetime.timedelta = datetime.timedelta(days=7),
                           dry_run: bool = False, allow_short_retention: bool = False) -> DataFrame:
    """Versions still readable after expiring history older than ``retain``."""
    table = carrier_fix(spark, root)
    kept = table.retained(retain, allow_short_retention)
    if not dry_run:
        left = table.expire(retain, allow_short_retention).store(work_dir(spark, "flights_expired"))
        kept = [v for v, _, _ in left.versions]
    return spark.createDataFrame([(v, True) for v in kept], "version bigint, readable boolean")


def flights_deep_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy the table, change the source (versions 1 and 2), then bring the copy
    up to date with the rows that came or went since."""
    path = work_dir(spark, "flights_copy")
    source = begin(flights(spark, root)).store(work_dir(spark, "flights_source"))
    copied = source.current
    source.read().write.parquet(f"{path}/{copied}")
    source = (source.update({"Carrier": F.lit(NEW_CARRIER)}, F.col("Carrier") == OLD_CARRIER)
              .delete(F.col("Carrier") == NEW_CARRIER).store(work_dir(spark, "flights_source")))
    topped_up(spark.read.parquet(f"{path}/{copied}"), source, copied).write.parquet(f"{path}/{source.current}")
    return spark.read.parquet(f"{path}/{source.current}")


def flights_branch(spark: SparkSession, root: str) -> DataFrame:
    """Branch at version 1 and delete the renamed rows on the branch only."""
    branch = carrier_fix(spark, root, upto=1).branch(1).delete(F.col("Carrier") == NEW_CARRIER)
    return branch.store(work_dir(spark, "flights_without_renamed")).read()


# ------------------------------------------------------ plain table changes

def _stored_flights(spark: SparkSession, root: str, name: str,
                    partition_by: Sequence[str] | None = None) -> str:
    path = work_dir(spark, name)
    if partition_by:
        files.write_partitioned(flights(spark, root), path, partition_by)
    else:
        files.write_overwrite(flights(spark, root), path)
    return path


def flights_append_twice(spark: SparkSession, root: str) -> DataFrame:
    """Append the flights to a stored copy of themselves: duplicates are kept."""
    path = _stored_flights(spark, root, "flights_append")
    tb.append_rows(flights(spark, root), path)
    return spark.read.parquet(path)


def flights_insert_overwrite(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Replace the stored table's rows with the flights of ``year``."""
    path = _stored_flights(spark, root, "flights_overwrite")
    tb.insert_overwrite(spark, flights(spark, root).where(F.col("Year") == year), path)
    return spark.read.parquet(path)


def flights_overwrite_partitions(spark: SparkSession, root: str, year: int = 2025,
                                 month: int = 1) -> DataFrame:
    """Reload the days of one month (non-cancelled flights only) into the
    date-partitioned table, replacing only those days' directories."""
    cols = ["Year", "Month", "DayofMonth"]
    path = _stored_flights(spark, root, "flights_by_day", cols)
    batch = flights(spark, root).where((F.col("Year") == year) & (F.col("Month") == month)
                                       & (F.col("Canceled") == 0))
    tb.overwrite_partitions(batch, path, cols)
    return spark.read.schema(schemas.FLIGHTS).parquet(path).select(*schemas.FLIGHTS.fieldNames())


def flights_zorder(spark: SparkSession, root: str,
                   columns: Sequence[str] = ("OriginAirportName", "DepDelay"),
                   n_files: int | None = None) -> DataFrame:
    """Re-lay the flights clustered on up to four columns.

    Without ``n_files`` the table's size decides how many files there are."""
    n_files = n_files or layout.files_for(spark, files.table_path(root, "flights"))
    dst = work_dir(spark, "flights_zorder")
    layout.write_clustered(flights(spark, root), list(columns), n_files, dst)
    return spark.read.parquet(dst)


# ------------------------------------------------- reference SQL (DuckDB)

def _renamed(old: str = OLD_CARRIER, new: str = NEW_CARRIER) -> str:
    cols = [f"CASE WHEN Carrier = '{old}' THEN '{new}' ELSE Carrier END AS Carrier"
            if c == "Carrier" else c for c in schemas.FLIGHTS.fieldNames()]
    return "SELECT " + ", ".join(cols) + " FROM flights"


FLIGHTS_UPDATE_CARRIER_SQL = _renamed()
FLIGHTS_VERSION_AS_OF_SQL = _renamed()
FLIGHTS_RESTORE_VERSION_SQL = _renamed()
FLIGHTS_DELETE_CARRIER_SQL = "SELECT * FROM flights WHERE Carrier IS DISTINCT FROM 'KM'"
FLIGHTS_DEEP_COPY_SQL = FLIGHTS_DELETE_CARRIER_SQL
FLIGHTS_BRANCH_SQL = FLIGHTS_DELETE_CARRIER_SQL
FLIGHTS_EXPIRE_HISTORY_SQL = (
    "SELECT v::BIGINT AS version, true AS readable FROM (SELECT 0 AS v UNION ALL SELECT 1 "
    "UNION ALL SELECT 2 UNION ALL SELECT 3) WHERE (SELECT count(*) FROM flights) >= 0")
FLIGHTS_APPEND_TWICE_SQL = "SELECT * FROM flights UNION ALL SELECT * FROM flights"
FLIGHTS_INSERT_OVERWRITE_SQL = "SELECT * FROM flights WHERE Year = 2025"
FLIGHTS_OVERWRITE_PARTITIONS_SQL = """
WITH b AS (SELECT * FROM flights WHERE Year = 2025 AND Month = 1 AND Canceled = 0),
     d AS (SELECT DISTINCT Year, Month, DayofMonth FROM b)
SELECT * FROM flights f
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.Year = f.Year AND d.Month = f.Month
                  AND d.DayofMonth = f.DayofMonth)
UNION ALL SELECT * FROM b"""
FLIGHTS_ZORDER_SQL = "SELECT * FROM flights"
