"""Load landed JSON lines whose fields change over time.

The caller declares the type of every field that may become a column. A field
becomes one in the load that first meets it; older rows read NULL there. What
does not fit a column is kept as JSON in ``_rescued_data``, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.functions.json import valid_json
from tarn.operators.tables import read_evolved
from tarn.sources.files import read_if_present
from tarn.streaming.ingest import batch_output, file_stream, foreach_batch, relative_source_file

RESCUED = "_rescued_data"

# Kinds of JSON value that a column of each type takes.
JSON_KINDS = {
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE|FLOAT",
    "string": "STRING",
    "timestamp": "STRING",
    "boolean": "BOOLEAN",
}


def json_fields(line: str) -> Column:
    """Fields of a JSON object by name; NULL for any other text."""
    value = F.try_parse_json(valid_json(line))
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value).cast("map<string,variant>")


def _typed(value: Column, data_type: str) -> Column:
    """The value in its column's type; NULL where it is of another kind."""
    return F.when(F.schema_of_variant(value).rlike(f"^({JSON_KINDS[data_type]})"),
                  value.cast("string").try_cast(data_type))


def typed_records(lines: DataFrame, columns: StructType, line: str = "value") -> DataFrame:
    """``lines`` with its JSON text turned into ``columns`` and the rescued rest.

    Names are case-sensitive. A missing field or a JSON null gives NULL. Text
    that is no JSON object gives NULL in every column and is rescued whole."""
    types = {f.name: f.dataType.simpleString() for f in columns.fields}

    def is_lost(name: Column, value: Column) -> Column:
        kept = F.lit(False)
        for column, data_type in types.items():
            kept = kept | (name == column) & _typed(value, data_type).isNotNull()
        return ~kept & (F.schema_of_variant(value) != "VOID")

    others = [c for c in lines.columns if c != line]
    parsed = lines.withColumn("__fields", json_fields(line))
    lost = parsed.withColumn("__lost", F.map_filter("__fields", is_lost))
    return lost.select(
        *others, *[_typed(F.col("__fields")[name], data_type).alias(name) for name, data_type in types.items()],
        F.when(F.col("__fields").isNull(), F.col(line))
        .when(F.size("__lost") > 0, F.to_json("__lost")).alias(RESCUED))


def load_lines(spark: SparkSession, landing: str, table: str, checkpoint: str, declared: StructType,
               first_columns: Sequence[str], relative_to: str | None = None) -> DataFrame:
    """Load the files that landed since the last call; the table afterwards.

    It starts with ``first_columns`` and gains other declared fields as they
    come. ``source_file`` is the file's path below ``relative_to``."""
    lines = (file_stream(spark, landing, StructType().add("value", "string"), "text")
             .withColumn("source_file", relative_source_file(relative_to or landing)))

    def write(batch: DataFrame, batch_id: int) -> None:
        known = set(first_columns)
        if read_if_present(spark, table) is not None:
            known |= set(read_evolved(spark, table).columns)
        met = (batch.select(F.explode(F.map_keys(json_fields("value"))).alias("name"))
               .where(F.col("name").isin(declared.fieldNames())).distinct())
        known |= {r.name for r in met.collect()}
        columns = StructType([f for f in declared.fields if f.name in known])
        typed_records(batch, columns).write.mode("overwrite").parquet(batch_output(table, batch_id))

    foreach_batch(lines, write, checkpoint)
    return read_evolved(spark, table).drop("batch_id")
