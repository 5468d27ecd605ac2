"""User-defined functions for the departure-hour rule and airport labels.

The rule (hour of an HHMM time, rounded down) exists in three forms so the
same logic can be called from SQL however a team prefers to write it:

* a stored SQL function, inlined by the optimizer like any expression
  (the fast path);
* a row-at-a-time Python function with no declared result type, so Spark
  returns its result as text;
* an Arrow-batched pandas function returning a nullable int.

Python bodies are defined inside factories so workers receive them by value
and never need to import this package.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

HOUR_SQL_FUNCTION = "dep_hour_sql"
HOUR_TEXT_FUNCTION = "dep_hour_text"
HOUR_BATCH_FUNCTION = "dep_hour_batch"
AIRPORT_LABEL_FUNCTION = "airport_label"


def create_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str,
                        temporary: bool = False) -> str:
    """Create (or replace) a scalar SQL function; persistent unless temporary."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(f"CREATE OR REPLACE {kind} {name}({params}) RETURNS {returns} RETURN {body}")
    return name


def create_hour_sql_function(spark: SparkSession, name: str = HOUR_SQL_FUNCTION) -> str:
    """floor(x / 100) of the HHMM text read as a whole number."""
    return create_sql_function(spark, name, "t STRING", "BIGINT",
                               "floor(try_cast(t AS BIGINT) / 100)")


def create_airport_label_function(spark: SparkSession, name: str = AIRPORT_LABEL_FUNCTION) -> str:
    """'Hub: ' or 'Airport: ' before the name (NULL hub counts as not a hub)."""
    return create_sql_function(
        spark, name, "airport_name STRING, hub BOOLEAN", "STRING",
        "CASE WHEN hub THEN concat('Hub: ', airport_name) "
        "ELSE concat('Airport: ', airport_name) END")


# Text accepted as a base-10 whole number: optional sign, digits, outer spaces.
WHOLE_NUMBER = r"\s*[+-]?[0-9]+\s*"


def hour_text_udf():
    """Row-at-a-time form; the undeclared result type makes it text ('8')."""
    import re
    pattern = re.compile(WHOLE_NUMBER)

    def hour(t):
        if t is None or not pattern.fullmatch(t):
            return None
        return str(int(t) // 100)
    return F.udf(hour)


def hour_batch_udf():
    """Arrow-batched form returning a nullable int."""
    pattern = WHOLE_NUMBER

    @F.pandas_udf("int")
    def hour(t: pd.Series) -> pd.Series:
        ok = t.str.fullmatch(pattern).fillna(False).astype(bool)
        x = pd.to_numeric(t.where(ok), errors="coerce")
        return (x // 100).astype("Int32")
    return hour


def register_hour_functions(spark: SparkSession) -> dict[str, str]:
    """Make all three forms callable from SQL."""
    spark.udf.register(HOUR_TEXT_FUNCTION, hour_text_udf())
    spark.udf.register(HOUR_BATCH_FUNCTION, hour_batch_udf())
    return {"sql": create_hour_sql_function(spark), "text": HOUR_TEXT_FUNCTION,
            "batch": HOUR_BATCH_FUNCTION}
