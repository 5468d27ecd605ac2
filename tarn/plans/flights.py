"""Flight-delay jobs: bronze loads, cleaning, the weather join and reports.

The flow is raw flights and weather -> bronze (landed unchanged) -> silver
(cleaned, typed) -> gold (each flight joined to the readings at its origin
airport in its scheduled departure hour) -> reports and model input.

Every job takes the dataset folder (``root``) holding ``flights.parquet``,
``weather.parquet`` and ``airports.parquet``. Reports read the raw flight
table directly; only the columns a report names reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.scalar import hhmm_to_hour, whole_number
from tarn.operators import relational as rel
from tarn.session import work_dir
from tarn.sources import files, schemas

# Model columns kept by the flight cleaning step, in output order.
CLEAN_FLIGHT_COLUMNS = [
    "OriginAirportCode", "OriginLatitude", "OriginLongitude", "Month", "DayofMonth",
    "CRSDepTime", "DayOfWeek", "Carrier", "DestAirportCode", "DestLatitude",
    "DestLongitude", "DepDel15",
]

# Columns of the gold table: flight attributes, then the hour's readings.
GOLD_COLUMNS = [
    "OriginAirportCode", "Month", "DayofMonth", "CRSDepHour", "DayOfWeek", "Carrier",
    "DestAirportCode", "DepDel15", "WindSpeed", "SeaLevelPressure", "HourlyPrecip",
]

# Marker values in the weather readings: M = missing, T = trace of rain.
WIND_MISSING, WIND_MISSING_VALUE, WIND_NULL_VALUE = "M", "0.005", "0.0"
PRESSURE_MISSING, PRESSURE_MISSING_VALUE = "M", "29.92"
PRECIP_TRACE, PRECIP_TRACE_VALUE, PRECIP_NULL_VALUE = "T", "0.005", "0.0"


def flights(spark: SparkSession, root: str) -> DataFrame:
    return files.read_table(spark, root, "flights")


def weather(spark: SparkSession, root: str) -> DataFrame:
    return files.read_table(spark, root, "weather")


def airports(spark: SparkSession, root: str) -> DataFrame:
    return files.read_table(spark, root, "airports")


# ---------------------------------------------------------------- cleaning

def clean_flights(raw: DataFrame) -> DataFrame:
    """Silver flights: the twelve model columns with ``CRSDepTime`` read as a
    whole number, rows with any NULL among them dropped, plus ``CRSDepHour``."""
    picked = raw.select(*[whole_number(c).alias(c) if c == "CRSDepTime" else F.col(c)
                          for c in CLEAN_FLIGHT_COLUMNS])
    return (picked.na.drop("any", subset=CLEAN_FLIGHT_COLUMNS)
            .withColumn("CRSDepHour", hhmm_to_hour("CRSDepTime")))


def _replace_marker(col: str, null_value: str | None, marker: str, marker_value: str):
    c = F.col(col)
    text = F.when(c == F.lit(marker), F.lit(marker_value)).otherwise(c)
    if null_value is not None:
        text = F.when(c.isNull(), F.lit(null_value)).otherwise(text)
    return text.try_cast("float").alias(col)


def clean_weather(raw: DataFrame) -> DataFrame:
    """Silver weather: airport, date, hour and three numeric readings.

    Wind: NULL -> 0, M -> 0.005. Pressure: M -> 29.92, NULL stays NULL.
    Rain: NULL -> 0, T -> 0.005. Markers match exactly (case and spaces
    count); any other non-numeric text becomes NULL."""
    return raw.select(
        "AirportCode", "Month", "Day",
        hhmm_to_hour("Time").alias("Hour"),
        _replace_marker("WindSpeed", WIND_NULL_VALUE, WIND_MISSING, WIND_MISSING_VALUE),
        _replace_marker("SeaLevelPressure", None, PRESSURE_MISSING, PRESSURE_MISSING_VALUE),
        _replace_marker("HourlyPrecip", PRECIP_NULL_VALUE, PRECIP_TRACE, PRECIP_TRACE_VALUE),
    )


def _join_keys(f: DataFrame, w: DataFrame):
    return ((f["OriginAirportCode"] == w["AirportCode"]) & (f["Month"] == w["Month"])
            & (f["DayofMonth"] == w["Day"]) & (f["CRSDepHour"] == w["Hour"]))


def flights_with_weather(silver_flights: DataFrame, silver_weather: DataFrame,
                         how: str = "inner") -> DataFrame:
    """Gold rows: each cleaned flight paired with every reading at its origin
    airport in its departure hour (year ignored, so readings of the same
    month, day and hour in another year match too).

    Both sides are hash-partitioned on the four keys; the hub airport's rows
    spread over its days and hours, and adaptive skew handling splits any
    partition that is still hot."""
    f, w = silver_flights.alias("f"), silver_weather.alias("w")
    joined = f.join(w, _join_keys(f, w), how)
    return joined.select(*[F.col(f"f.{c}") for c in GOLD_COLUMNS[:8]],
                         *[F.col(f"w.{c}") for c in GOLD_COLUMNS[8:]])


def gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold table as a lazy plan over the raw tables."""
    return flights_with_weather(clean_flights(flights(spark, root)),
                                clean_weather(weather(spark, root)))


GOLD_SCHEMA = schemas.GOLD


# ----------------------------------------------------- materialized layers

def clean_flights_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the silver flight table (replacing earlier contents) and read it back."""
    out = out or work_dir(spark, "flights_silver")
    files.write_overwrite(clean_flights(flights(spark, root)), out)
    return spark.read.parquet(out)


def clean_weather_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the silver weather table (replacing earlier contents) and read it back."""
    out = out or work_dir(spark, "weather_silver")
    files.write_overwrite(clean_weather(weather(spark, root)), out)
    return spark.read.parquet(out)


def flights_with_weather_job(spark: SparkSession, root: str, out: str | None = None,
                             table: str = "flights_gold") -> DataFrame:
    """Silver flights and weather first, then the gold join, exported as
    comma-separated text with a header and registered with its declared
    schema so reading it back keeps names and types."""
    base = out or work_dir(spark, "flights_gold")
    sf = clean_flights_job(spark, root, f"{base}/silver_flights")
    sw = clean_weather_job(spark, root, f"{base}/silver_weather")
    files.csv_sink(flights_with_weather(sf, sw), f"{base}/gold_csv")
    return files.register_table(spark, table, f"{base}/gold_csv", fmt="csv",
                                schema=GOLD_SCHEMA, options={"header": "true"})


def bronze_load(spark: SparkSession, df: DataFrame, table: str, location: str,
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Land rows unchanged as a named bronze table, replacing earlier contents.

    With ``partition_by`` the files are laid out one directory per value, and
    the table is read back with the original schema and column order."""
    schema = df.schema
    if partition_by:
        files.write_partitioned(df, location, list(partition_by))
        files.register_table(spark, table, location, partitioned=True)
    else:
        files.write_overwrite(df, location)
        files.register_table(spark, table, location, schema=schema)
    return spark.table(table).select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def flights_bronze_load(spark: SparkSession, root: str, partitioned: bool = False) -> DataFrame:
    """Raw flights as table ``flights_bronze``, optionally laid out by date."""
    return bronze_load(spark, flights(spark, root), "flights_bronze",
                       work_dir(spark, "flights_bronze"),
                       ["Year", "Month", "DayofMonth"] if partitioned else None)


def weather_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw weather as table ``weather_bronze``; marker text such as M and T stays."""
    return bronze_load(spark, weather(spark, root), "weather_bronze",
                       work_dir(spark, "weather_bronze"))


# ----------------------------------------------------------------- gold reports

def delayed_routes(spark: SparkSession, root: str) -> DataFrame:
    """Delayed departures per route in the gold table.

    Readings are first counted per airport-hour, so the join meets one row
    per key on the weather side and only delayed flights on the other; the
    sum of those counts equals the number of gold rows per route."""
    sf = clean_flights(flights(spark, root)).where(F.col("DepDel15") == 1)
    readings = (clean_weather(weather(spark, root))
                .groupBy("AirportCode", "Month", "Day", "Hour")
                .agg(F.count(F.lit(1)).alias("readings")))
    f, w = sf.alias("f"), readings.alias("w")
    return (f.join(w, _join_keys(f, w))
            .groupBy(F.col("f.OriginAirportCode").alias("origin"),
                     F.col("f.DestAirportCode").alias("dest"))
            .agg(F.sum("w.readings").alias("delayed"))
            .orderBy(F.desc("delayed"), "origin", "dest"))


def flights_left_weather(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights with their departure-hour readings, keeping flights
    that have none (readings NULL)."""
    return flights_with_weather(clean_flights(flights(spark, root)),
                                clean_weather(weather(spark, root)), how="left")


# ------------------------------------------------------------ raw reports

def count_flights(rows: DataFrame) -> DataFrame:
    return rel.count_rows(rows, "flights")


def flight_count(spark: SparkSession, root: str) -> DataFrame:
    return count_flights(flights(spark, root))


def count_name_matches(rows: DataFrame, needle: str = "International") -> DataFrame:
    """Flights whose origin airport name contains ``needle`` (case-sensitive)."""
    return rel.count_rows(rows.where(F.col("OriginAirportName").contains(needle)), "matches")


def airport_name_match_count(spark: SparkSession, root: str, needle: str = "International") -> DataFrame:
    return count_name_matches(flights(spark, root), needle)


def flights_by_month(spark: SparkSession, root: str) -> DataFrame:
    return rel.group_count(flights(spark, root), ["Month"], "flights").orderBy("Month")


def flights_by_origin(spark: SparkSession, root: str) -> DataFrame:
    return (rel.group_count(flights(spark, root), ["OriginAirportName"], "departures")
            .orderBy(F.desc("departures"), F.asc_nulls_last("OriginAirportName")))


def flights_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return rel.group_count(flights(spark, root), ["Carrier"], "flights")


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    return rel.group_count(flights(spark, root), ["DepDel15"], "rows")


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    return flights(spark, root).select("DepDel15").distinct()


def distinct_label_count(spark: SparkSession, root: str) -> DataFrame:
    return flights(spark, root).agg(F.count_distinct("DepDel15").alias("DepDel15_Valid"))


def label_null_percentage(spark: SparkSession, root: str) -> DataFrame:
    return rel.null_percentage(flights(spark, root), "DepDel15")


def delays_per_origin(df: DataFrame) -> DataFrame:
    return (df.where(F.col("DepDelay") >= 15)
            .groupBy(F.col("OriginAirportName").alias("origin"))
            .agg(F.count(F.lit(1)).alias("total_delays"))
            .orderBy(F.desc_nulls_last("origin")))


def delays_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Departures delayed 15 minutes or more per origin airport name."""
    return delays_per_origin(flights(spark, root))


def delays_on_day(rows: DataFrame, year: int = 2025, month: int = 1, day: int = 7) -> DataFrame:
    """As ``delays_by_airport`` for one date; the date filter reaches the scan
    (and prunes directories when the table is laid out by date)."""
    return delays_per_origin(rows.where((F.col("Year") == year) & (F.col("Month") == month) & (F.col("DayofMonth") == day)))


def delays_by_airport_day(spark: SparkSession, root: str, year: int = 2025, month: int = 1,
                          day: int = 7) -> DataFrame:
    return delays_on_day(flights(spark, root), year, month, day)


def delays_in_months(rows: DataFrame, year: int = 2024, months: Sequence[int] = (10, 11)) -> DataFrame:
    return delays_per_origin(rows.where((F.col("Year") == year) & F.col("Month").isin(list(months))))


def delays_by_airport_two_months(spark: SparkSession, root: str, year: int = 2024,
                                 months: Sequence[int] = (10, 11)) -> DataFrame:
    return delays_in_months(flights(spark, root), year, months)


def top_delay_airports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` origin airports with the most delayed departures."""
    sums = (flights(spark, root).groupBy(F.col("OriginAirportName").alias("origin_airport"))
            .agg(F.sum("DepDel15").alias("dep_total_delays")))
    return rel.top_k(sums, [F.desc_nulls_last("dep_total_delays"),
                            F.asc_nulls_last("origin_airport")], k)


def delay_stats(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("OriginAirportName").alias("origin"))
            .agg(F.max("DepDelay").alias("maxdelay"), F.min("DepDelay").alias("mindelay"),
                 F.avg("DepDelay").alias("avgdelay"))
            .orderBy(F.desc_nulls_last("maxdelay")))


def delay_stats_by_airport(spark: SparkSession, root: str) -> DataFrame:
    return delay_stats(flights(spark, root))


def delayed_route_names(spark: SparkSession, root: str) -> DataFrame:
    return (flights(spark, root).where(F.col("DepDel15") == 1)
            .groupBy("OriginAirportName", "DestAirportName")
            .agg(F.count(F.lit(1)).alias("delay_count"))
            .orderBy(F.desc("delay_count")))


def flight_profile(spark: SparkSession, root: str) -> DataFrame:
    return rel.profile(flights(spark, root))


def weather_only_airports(spark: SparkSession, root: str) -> DataFrame:
    w = weather(spark, root).select(F.col("AirportCode").alias("airport_code"))
    f = flights(spark, root).select(F.col("OriginAirportCode").alias("airport_code"))
    return rel.set_minus(w, f)


def airports_in_both(spark: SparkSession, root: str) -> DataFrame:
    w = weather(spark, root).select(F.col("AirportCode").alias("airport_code"))
    f = flights(spark, root).select(F.col("OriginAirportCode").alias("airport_code"))
    return rel.set_intersect(w, f)


def all_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    f = flights(spark, root)
    return rel.set_union(f.select(F.col("OriginAirportCode").alias("airport_code")),
                         f.select(F.col("DestAirportCode").alias("airport_code")))


def carrier_month_grid(spark: SparkSession, root: str) -> DataFrame:
    """Flights per carrier for every (year, month) in the data, zero-filled."""
    return rel.dense_grid_counts(flights(spark, root), ["Year", "Month"], "Carrier", "flights")


def flights_unknown_airports(spark: SparkSession, root: str) -> DataFrame:
    """Origin and destination codes missing from the airport lookup.

    Codes are counted per role before the lookup, so the anti join sees one
    row per distinct code."""
    f = flights(spark, root)
    codes = (f.select(F.inline(F.array(
        F.struct(F.col("OriginAirportCode").alias("airport_code"), F.lit("origin").alias("role")),
        F.struct(F.col("DestAirportCode").alias("airport_code"), F.lit("destination").alias("role")))))
        .where(F.col("airport_code").isNotNull())
        .groupBy("airport_code", "role").agg(F.count(F.lit(1)).alias("flights")))
    lookup = airports(spark, root).select("airport_code")
    return codes.join(lookup, "airport_code", "left_anti")


def airports_with_departures(spark: SparkSession, root: str) -> DataFrame:
    """Lookup rows of airports with at least one departing flight."""
    origins = flights(spark, root).select(F.col("OriginAirportCode").alias("airport_code")).distinct()
    return airports(spark, root).join(origins, "airport_code", "left_semi")


# ------------------------------------------------- reference SQL (DuckDB)

FLIGHT_COUNT_SQL = "SELECT count(*) AS flights FROM flights"

AIRPORT_NAME_MATCH_COUNT_SQL = (
    "SELECT count(*) AS matches FROM flights WHERE contains(OriginAirportName, 'International')")

FLIGHTS_BY_MONTH_SQL = "SELECT Month, count(*) AS flights FROM flights GROUP BY Month ORDER BY Month"

FLIGHTS_BY_ORIGIN_SQL = """
SELECT OriginAirportName, count(*) AS departures FROM flights
GROUP BY OriginAirportName ORDER BY departures DESC, OriginAirportName NULLS LAST"""

FLIGHTS_BY_CARRIER_SQL = "SELECT Carrier, count(*) AS flights FROM flights GROUP BY Carrier"

LABEL_BALANCE_SQL = "SELECT DepDel15, count(*) AS rows FROM flights GROUP BY DepDel15"

DISTINCT_LABELS_SQL = "SELECT DISTINCT DepDel15 FROM flights"

DISTINCT_LABEL_COUNT_SQL = "SELECT count(DISTINCT DepDel15) AS DepDel15_Valid FROM flights"

LABEL_NULL_PERCENTAGE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
       ELSE 100.0 * count(*) FILTER (WHERE DepDel15 IS NULL) / count(*) END AS null_pct
FROM flights"""

DELAYS_BY_AIRPORT_SQL = """
SELECT OriginAirportName AS origin, count(*) AS total_delays FROM flights
WHERE DepDelay >= 15 GROUP BY OriginAirportName ORDER BY origin DESC NULLS LAST"""

DELAYS_BY_AIRPORT_DAY_SQL = """
SELECT OriginAirportName AS origin, count(*) AS total_delays FROM flights
WHERE Year = 2025 AND Month = 1 AND DayofMonth = 7 AND DepDelay >= 15
GROUP BY OriginAirportName ORDER BY origin DESC NULLS LAST"""

DELAYS_BY_AIRPORT_TWO_MONTHS_SQL = """
SELECT OriginAirportName AS origin, count(*) AS total_delays FROM flights
WHERE Year = 2024 AND Month IN (10, 11) AND DepDelay >= 15
GROUP BY OriginAirportName ORDER BY origin DESC NULLS LAST"""

TOP_DELAY_AIRPORTS_SQL = """
SELECT OriginAirportName AS origin_airport, sum(DepDel15) AS dep_total_delays FROM flights
GROUP BY OriginAirportName
ORDER BY dep_total_delays DESC NULLS LAST, origin_airport ASC NULLS LAST LIMIT 10"""

DELAY_STATS_BY_AIRPORT_SQL = """
SELECT OriginAirportName AS origin, max(DepDelay) AS maxdelay, min(DepDelay) AS mindelay,
       avg(DepDelay) AS avgdelay
FROM flights GROUP BY OriginAirportName ORDER BY maxdelay DESC NULLS LAST"""

DELAYED_ROUTE_NAMES_SQL = """
SELECT OriginAirportName, DestAirportName, count(*) AS delay_count FROM flights
WHERE DepDel15 = 1 GROUP BY OriginAirportName, DestAirportName ORDER BY delay_count DESC"""

WEATHER_ONLY_AIRPORTS_SQL = """
SELECT AirportCode AS airport_code FROM weather
EXCEPT SELECT OriginAirportCode FROM flights"""

AIRPORTS_IN_BOTH_SQL = """
SELECT AirportCode AS airport_code FROM weather
INTERSECT SELECT OriginAirportCode FROM flights"""

ALL_AIRPORT_CODES_SQL = """
SELECT OriginAirportCode AS airport_code FROM flights
UNION SELECT DestAirportCode FROM flights"""

CARRIER_MONTH_GRID_SQL = """
WITH c AS (SELECT DISTINCT Carrier FROM flights WHERE Carrier IS NOT NULL),
     m AS (SELECT DISTINCT Year, Month FROM flights),
     n AS (SELECT Carrier, Year, Month, count(*) AS k FROM flights GROUP BY ALL)
SELECT c.Carrier, m.Year, m.Month, coalesce(n.k, 0) AS flights
FROM c CROSS JOIN m
LEFT JOIN n ON n.Carrier = c.Carrier AND n.Year IS NOT DISTINCT FROM m.Year
           AND n.Month IS NOT DISTINCT FROM m.Month"""

FLIGHTS_UNKNOWN_AIRPORTS_SQL = """
WITH codes AS (
  SELECT OriginAirportCode AS airport_code, 'origin' AS role FROM flights
  UNION ALL SELECT DestAirportCode, 'destination' FROM flights)
SELECT airport_code, role, count(*) AS flights FROM codes
WHERE airport_code IS NOT NULL
  AND airport_code NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
GROUP BY airport_code, role"""

AIRPORTS_WITH_DEPARTURES_SQL = """
SELECT * FROM airports a
WHERE EXISTS (SELECT 1 FROM flights f WHERE f.OriginAirportCode = a.airport_code)"""

_SILVER_FLIGHTS_SQL = """
SELECT * , floor(CRSDepTime / 100)::BIGINT AS CRSDepHour FROM (
  SELECT OriginAirportCode, OriginLatitude, OriginLongitude, Month, DayofMonth,
         TRY_CAST(CRSDepTime AS BIGINT) AS CRSDepTime, DayOfWeek, Carrier, DestAirportCode,
         DestLatitude, DestLongitude, DepDel15 FROM flights)
WHERE OriginAirportCode IS NOT NULL AND OriginLatitude IS NOT NULL
  AND OriginLongitude IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
  AND CRSDepTime IS NOT NULL AND DayOfWeek IS NOT NULL AND Carrier IS NOT NULL
  AND DestAirportCode IS NOT NULL AND DestLatitude IS NOT NULL
  AND DestLongitude IS NOT NULL AND DepDel15 IS NOT NULL"""

_SILVER_WEATHER_SQL = """
SELECT AirportCode, Month, Day, floor(Time / 100)::BIGINT AS Hour,
  TRY_CAST(CASE WHEN WindSpeed IS NULL THEN '0.0' WHEN WindSpeed = 'M' THEN '0.005'
           ELSE WindSpeed END AS FLOAT) AS WindSpeed,
  TRY_CAST(CASE WHEN SeaLevelPressure = 'M' THEN '29.92' ELSE SeaLevelPressure END AS FLOAT)
           AS SeaLevelPressure,
  TRY_CAST(CASE WHEN HourlyPrecip IS NULL THEN '0.0' WHEN HourlyPrecip = 'T' THEN '0.005'
           ELSE HourlyPrecip END AS FLOAT) AS HourlyPrecip
FROM weather"""

CLEAN_FLIGHTS_SQL = _SILVER_FLIGHTS_SQL

CLEAN_WEATHER_SQL = _SILVER_WEATHER_SQL

_GOLD_SELECT = """
SELECT f.OriginAirportCode, f.Month, f.DayofMonth, f.CRSDepHour, f.DayOfWeek, f.Carrier,
       f.DestAirportCode, f.DepDel15, w.WindSpeed, w.SeaLevelPressure, w.HourlyPrecip
FROM ({f}) f {how} JOIN ({w}) w
  ON f.OriginAirportCode = w.AirportCode AND f.Month = w.Month AND f.DayofMonth = w.Day
 AND f.CRSDepHour = w.Hour"""

FLIGHTS_WITH_WEATHER_SQL = _GOLD_SELECT.format(f=_SILVER_FLIGHTS_SQL, w=_SILVER_WEATHER_SQL, how="")

FLIGHTS_LEFT_WEATHER_SQL = _GOLD_SELECT.format(f=_SILVER_FLIGHTS_SQL, w=_SILVER_WEATHER_SQL,
                                               how="LEFT")

DELAYED_ROUTES_SQL = f"""
SELECT OriginAirportCode AS origin, DestAirportCode AS dest, count(*) AS delayed
FROM ({FLIGHTS_WITH_WEATHER_SQL}) g WHERE DepDel15 = 1
GROUP BY OriginAirportCode, DestAirportCode ORDER BY delayed DESC, origin, dest"""

FLIGHTS_BRONZE_LOAD_SQL = "SELECT * FROM flights"

WEATHER_BRONZE_LOAD_SQL = "SELECT * FROM weather"


# ------------------------------------------- user functions and CSV round trip

def dep_hour_functions(spark: SparkSession, root: str) -> DataFrame:
    """The departure-hour rule through a stored SQL function, a row-wise and
    a batch-wise Python function, all called from SQL over the distinct
    scheduled departure times."""
    from tarn.functions import udfs
    names = udfs.register_hour_functions(spark)
    (flights(spark, root).where(F.col("CRSDepTime").isNotNull())
     .select(F.col("CRSDepTime").alias("t")).distinct()
     .createOrReplaceTempView("dep_times"))
    return spark.sql(
        f"SELECT t AS crs_dep_time, {names['sql']}(t) AS hour_sql, {names['text']}(t) AS hour_text, "
        f"{names['batch']}(t) AS hour_batch FROM dep_times")


def airport_labels(spark: SparkSession, root: str) -> DataFrame:
    """Airport display labels from a stored SQL function that later sessions
    can call as well."""
    from tarn.functions import udfs
    fn = udfs.create_airport_label_function(spark)
    airports(spark, root).createOrReplaceTempView("airport_lookup")
    return spark.sql(f"SELECT airport_code, {fn}(airport_name, hub) AS label FROM airport_lookup")


def flights_csv_parity(spark: SparkSession, root: str, table: str = "flights_csv") -> DataFrame:
    """Export flights as CSV with a header and read it back untyped, with
    inferred types and with the declared schema (registered as a table)."""
    path = work_dir(spark, "flights_csv")
    files.csv_sink(flights(spark, root), path)
    modes = [("untyped", files.csv_scan(spark, path)),
             ("inferred", files.csv_scan_inferred(spark, path)),
             ("declared", files.register_table(spark, table, path, fmt="csv",
                                               schema=schemas.FLIGHTS,
                                               options={"header": "true"}))]
    out = None
    for mode, df in modes:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(mode).alias("mode"), "rows",
            F.lit(files.text_columns(df)).cast("int").alias("text_columns"))
        out = row if out is None else out.unionByName(row)
    return out


DEP_HOUR_FUNCTIONS_SQL = """
SELECT t AS crs_dep_time, floor(TRY_CAST(t AS BIGINT) / 100)::BIGINT AS hour_sql,
       CAST(floor(TRY_CAST(t AS BIGINT) / 100)::BIGINT AS VARCHAR) AS hour_text,
       floor(TRY_CAST(t AS BIGINT) / 100)::INT AS hour_batch
FROM (SELECT DISTINCT CRSDepTime AS t FROM flights WHERE CRSDepTime IS NOT NULL)"""

AIRPORT_LABELS_SQL = """
SELECT airport_code, CASE WHEN hub THEN 'Hub: ' || airport_name ELSE 'Airport: ' || airport_name END
       AS label FROM airports"""

FLIGHTS_CSV_PARITY_SQL = """
SELECT mode, (SELECT count(*) FROM flights) AS rows, text_columns
FROM (VALUES ('untyped', 20), ('inferred', 5), ('declared', 7)) m(mode, text_columns)"""


def weather_by_airport_hour(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings per airport, month, day and hour: the weather side of
    the gold join as it is pre-aggregated for route reports."""
    return (clean_weather(weather(spark, root))
            .groupBy("AirportCode", "Month", "Day", "Hour")
            .agg(F.count(F.lit(1)).alias("readings")))


WEATHER_BY_AIRPORT_HOUR_SQL = f"""
SELECT AirportCode, Month, Day, Hour, count(*) AS readings FROM ({_SILVER_WEATHER_SQL})
GROUP BY AirportCode, Month, Day, Hour"""
