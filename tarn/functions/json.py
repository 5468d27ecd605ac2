"""JSON and message-payload expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def valid_json(col: str | Column) -> Column:
    """The text where it is exactly one JSON value, else NULL.

    Spark's JSON functions pass over text after a complete value. Read as the
    first element of an array, such text is an error or moves the second one."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(F.get_json_object(F.concat(F.lit("["), text, F.lit(",0]")), "$[1]") == "0", text)


def json_path(col: str | Column, path: str) -> Column:
    """Value at a JSONPath as text without quotes, without a schema.

    NULL when the path is absent, its value is JSON null or the text is not
    valid JSON; field names are case-sensitive."""
    return F.get_json_object(valid_json(col), path)


def parse_json_columns(df: DataFrame, col: str | Column, schema: StructType,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the JSON text in ``col`` parsed into top-level columns.

    Fields outside the schema are dropped. Malformed text (a truncated document,
    for instance) gives NULL in every column: the parser records such rows in a
    corrupt-record slot. The parsed struct unfolds through a generator, which
    later filters are not pushed below, so each text is parsed a single time."""
    slot = "_corrupt_record"
    with_slot = StructType(list(schema.fields) + [StructField(slot, StringType())])
    parsed = F.from_json(valid_json(col), with_slot, {"columnNameOfCorruptRecord": slot, "mode": "PERMISSIVE"})
    names = [f"__{f.name}" for f in with_slot.fields]
    unfolded = df.select(*keep, F.inline(F.array(parsed)).alias(*names))
    ok = F.col(f"__{slot}").isNull()
    return unfolded.select(*keep, *[F.when(ok, F.col(f"`__{f.name}`")).alias(f.name) for f in schema.fields])
