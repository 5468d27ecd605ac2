"""Declared schemas of the landed tables and the event payload.

Schemas are built from Python types so modules can define them at import
time, before any session exists.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DataType, DateType,
                               DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StringType, StructField, StructType, TimestampType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "smallint": ShortType(), "float": FloatType(), "double": DoubleType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp": TimestampType(),
    "binary": BinaryType(),
}


def flat_schema(spec: str) -> StructType:
    """``"a int, b string"`` -> StructType, for flat schemas of simple types."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


FLIGHTS = flat_schema(
    "Year int, Month int, DayofMonth int, DayOfWeek int, Carrier string, CRSDepTime string, "
    "DepDelay int, DepDel15 int, CRSArrTime string, ArrDelay int, ArrDel15 int, "
    "Canceled smallint, OriginAirportCode string, OriginAirportName string, "
    "OriginLatitude float, OriginLongitude float, DestAirportCode string, "
    "DestAirportName string, DestLatitude float, DestLongitude float")

GOLD = flat_schema(
    "OriginAirportCode string, Month int, DayofMonth int, CRSDepHour bigint, DayOfWeek int, "
    "Carrier string, DestAirportCode string, DepDel15 int, WindSpeed float, "
    "SeaLevelPressure float, HourlyPrecip float")

ITEM = StructType([
    StructField("item_id", StringType()), StructField("item_name", StringType()),
    StructField("item_revenue_in_usd", DoubleType()), StructField("price_in_usd", DoubleType()),
    StructField("quantity", LongType()),
])

# The click event carried in each message value; fields outside it are dropped.
CLICK_EVENT = StructType([
    StructField("device", StringType()),
    StructField("event_name", StringType()),
    StructField("event_previous_timestamp", LongType()),
    StructField("event_timestamp", LongType()),
    StructField("geo", StructType([StructField("city", StringType()),
                                   StructField("state", StringType())])),
    StructField("items", ArrayType(ITEM)),
    StructField("traffic_source", StringType()),
    StructField("user_first_touch_timestamp", LongType()),
    StructField("user_id", StringType()),
])

# What the sales figures need of a click event; only purchases state a revenue.
PURCHASE = StructType([
    StructField("ecommerce", StructType([StructField("purchase_revenue_in_usd", DoubleType())])),
    StructField("event_timestamp", LongType()),
    StructField("items", ArrayType(ITEM)),
])

CUSTOMER_CHANGE = flat_schema(
    "customer_id bigint, name string, email string, address string, city string, "
    "state string, zip_code string, operation string, timestamp bigint")

ORDER = flat_schema(
    "order_id bigint, customer_id bigint, order_timestamp bigint, notifications string")

STATUS = flat_schema("order_id bigint, order_status string, status_timestamp bigint")

DEVICE_READING = flat_schema("device_id bigint, heartrate double, time timestamp")

# Raw device records; battery and firmware came with later devices.
DEVICE_LINE = flat_schema("device_id bigint, heartrate double, time timestamp, battery bigint, firmware string")
