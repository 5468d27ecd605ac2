"""Tables whose earlier states stay readable, by two plain columns.

Every row carries ``valid_from``, the version that brought it in, and
``valid_to``, the version that took it out (NULL: still there). The state at a
version is one filter on these columns. A change is a projection of all rows
without a shuffle, so several changes that are stored together cost one pass.

A ``History`` is a value: each change gives a new one and leaves the old one as
it was. ``store`` writes it to a new folder, partitioned by ``valid_to``, so that
reading the present state opens no superseded rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.sources.files import open_folders

SPAN = ["valid_from", "valid_to"]
VERSIONS = "version bigint, commit_ts timestamp, operation string"
DEFAULT_RETENTION = datetime.timedelta(days=7)
# Open files take memory; a task that meets more versions than this sorts the rest of its rows.
MOST_OPEN = 16
# Bits that tell which rows may have gone from a source: 16 MB.
SLOTS = 2 ** 27


class VersionNotFound(ValueError):
    """The requested version does not exist or has been expired."""


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def _valid_at(version: int | Column) -> Column:
    return (F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version))


@dataclass(frozen=True)
class History:
    """``rows`` of all readable versions, and (version, time, operation) of each."""

    rows: DataFrame
    versions: tuple[tuple[int, datetime.datetime, str], ...]

    @property
    def current(self) -> int:
        return self.versions[-1][0]

    def _require(self, version: int) -> None:
        if version not in [v for v, _, _ in self.versions]:
            raise VersionNotFound(f"there is no version {version}")

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it stood at ``version`` (default: now)."""
        if version is None:
            return self.rows.where("valid_to IS NULL").drop(*SPAN)
        self._require(version)
        return self.rows.where(_valid_at(version)).drop(*SPAN)

    def _changed(self, operation: str, ends: Column, returns: Column | None = None,
                 values: Mapping[str, Column] | None = None) -> History:
        """The next version: rows that meet ``ends`` are taken out, and those that
        meet ``returns`` come in once more, with new ``values``."""
        at = self.current + 1
        end = F.when(ends, F.lit(at)).otherwise(F.col("valid_to"))
        if returns is None:
            rows = self.rows.withColumn("valid_to", end)
        else:
            span = lambda start, end, new: F.struct(start.alias("start"), end.alias("end"), F.lit(new).alias("new"))
            old, new = span(F.col("valid_from"), end, False), span(F.lit(at), F.lit(None).cast("int"), True)
            types = dict(self.rows.dtypes)
            fresh = {name: F.when(F.col("_span.new"), value.cast(types[name])).otherwise(F.col(name))
                     for name, value in (values or {}).items()}
            rows = (self.rows.withColumn("_span", F.explode(F.when(returns, F.array(old, new)).otherwise(F.array(old))))
                    .withColumns(fresh | {"valid_from": F.col("_span.start"), "valid_to": F.col("_span.end")}).drop("_span"))
        return History(rows, (*self.versions, (at, _now(), operation)))

    def update(self, assignments: Mapping[str, Column], cond: Column) -> History:
        """Give the rows that meet ``cond`` new values; an unknown condition changes nothing."""
        hit = F.col("valid_to").isNull() & F.coalesce(cond, F.lit(False))
        return self._changed("UPDATE", hit, hit, assignments)

    def delete(self, cond: Column) -> History:
        """Take out the rows that meet ``cond``; an unknown condition keeps the row."""
        return self._changed("DELETE", F.col("valid_to").isNull() & F.coalesce(cond, F.lit(False)))

    def restore(self, version: int) -> History:
        """Make ``version`` current again. Rows that are in both states stay untouched."""
        self._require(version)
        then, now = _valid_at(version), F.col("valid_to").isNull()
        return self._changed("RESTORE", now & ~then, then & ~now)

    def branch(self, version: int) -> History:
        """A history of its own that goes on from ``version``."""
        self._require(version)
        rows = self.rows.where(F.col("valid_from") <= version).withColumn(
            "valid_to", F.when(F.col("valid_to") <= version, F.col("valid_to")))
        return History(rows, tuple(v for v in self.versions if v[0] <= version))

    def summary(self) -> DataFrame:
        """One row per version: commit time, operation, rows added and removed.

        After an expiry, only rows that are still held count."""
        spark = self.rows.sparkSession
        spans = self.rows.groupBy(*SPAN).agg(F.count(F.lit(1)).alias("n"))
        ends = spans.select(F.explode(F.array(
            F.struct(F.col("valid_from").alias("version"), F.col("n").alias("added"), F.lit(0).cast("bigint").alias("removed")),
            F.struct(F.col("valid_to").alias("version"), F.lit(0).cast("bigint").alias("added"), F.col("n").alias("removed")))
        ).alias("end")).select("end.*")
        counts = ends.groupBy("version").agg(F.sum("added").alias("rows_added"), F.sum("removed").alias("rows_removed"))
        return (spark.createDataFrame(list(self.versions), VERSIONS).join(counts, "version", "left")
                .fillna(0, ["rows_added", "rows_removed"]).orderBy("version"))

    def retained(self, retain: datetime.timedelta = DEFAULT_RETENTION, allow_short_retention: bool = False,
                 keep: Sequence[int] = ()) -> list[int]:
        """Versions that expiry leaves: the current one, those committed within
        ``retain`` of now, and those in ``keep``, such as the start of a branch."""
        if retain < DEFAULT_RETENTION and not allow_short_retention:
            raise ValueError(f"retention under {DEFAULT_RETENTION.days} days needs an override")
        oldest = _now() - retain
        return [v for v, time, _ in self.versions if v == self.current or v in keep or time > oldest]

    def expire(self, retain: datetime.timedelta = DEFAULT_RETENTION, allow_short_retention: bool = False,
               keep: Sequence[int] = ()) -> History:
        """The history without its expired versions and the rows that only they held."""
        kept = self.retained(retain, allow_short_retention, keep)
        return History(self.rows.where(F.exists(F.lit(kept), _valid_at)), tuple(v for v in self.versions if v[0] in kept))

    def store(self, path: str) -> History:
        """Write everything to the new folder ``path``, the versions last, and read it from there."""
        with open_folders(self.rows.sparkSession, min(len(self.versions), MOST_OPEN)):
            self.rows.write.partitionBy("valid_to").parquet(f"{path}/rows")
        self.rows.sparkSession.createDataFrame(list(self.versions), VERSIONS).coalesce(1).write.parquet(f"{path}/versions")
        return load(self.rows.sparkSession, path, self.rows.schema)


def begin(rows: DataFrame) -> History:
    """A history whose version 0 holds ``rows``."""
    if {c.lower() for c in rows.columns} & {*SPAN, "_span"}:
        raise ValueError(f"the columns {SPAN} and _span are taken")
    return History(rows.withColumns({"valid_from": F.lit(0), "valid_to": F.lit(None).cast("int")}), ((0, _now(), "WRITE"),))


def load(spark: SparkSession, path: str, schema: StructType | None = None) -> History:
    """The history stored in ``path``; ``schema`` is needed only if it holds no row."""
    schema = schema or StructType([f for f in spark.read.parquet(f"{path}/rows").schema if f.name != "valid_to"]).add("valid_to", "integer")
    versions = spark.read.parquet(f"{path}/versions").orderBy("version").collect()
    return History(spark.read.schema(schema).parquet(f"{path}/rows"),
                   tuple((v.version, v.commit_ts.astimezone(datetime.timezone.utc), v.operation) for v in versions))


def topped_up(copy: DataFrame, source: History, since: int) -> DataFrame:
    """``copy``, taken from ``source`` at version ``since``, with all later changes.

    Only rows that came or went after ``since`` are read from the source. One equal row
    of the copy goes for each that went; the copy's other rows, its own included, stay."""
    source._require(since)
    then, now = _valid_at(since), F.col("valid_to").isNull()
    added, gone = source.rows.where(now & ~then).drop(*SPAN), source.rows.where(then & ~now).drop(*SPAN)
    # Rows unlike any that went need no counting. Each row has a bit by its hash; the bits of
    # those that went are few bytes however many they are, so the copy's other rows stay in place.
    slot = F.pmod(F.xxhash64(*copy.columns), F.lit(SLOTS))
    bucket, bit = F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot)
    marks = gone.select(bucket, bit.alias("_bit")).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    keyed = copy.withColumns({"_bucket": bucket, "_bit": bit}).join(F.broadcast(marks), "_bucket", "left")
    rest = keyed.where(marked).select(*copy.columns).exceptAll(gone.select(*copy.columns))
    return keyed.where(~marked).select(*copy.columns).unionByName(rest).unionByName(added)
