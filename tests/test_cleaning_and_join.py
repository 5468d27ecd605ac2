from pyspark.sql import functions as F

from tarn.plans import flights as fl
from tarn.sources import schemas

from sorted_rows import rows


def _flights(spark, data):
    base = {c: None for c in schemas.FLIGHTS.fieldNames()}
    out = []
    for d in data:
        r = dict(base, Year=2024, Month=10, DayofMonth=1, DayOfWeek=2, Carrier="AA",
                 OriginAirportCode="AAA", OriginLatitude=1.0, OriginLongitude=2.0,
                 DestAirportCode="BBB", DestLatitude=3.0, DestLongitude=4.0, DepDel15=0,
                 Canceled=0)
        r.update(d)
        out.append(tuple(r[c] for c in schemas.FLIGHTS.fieldNames()))
    return spark.createDataFrame(out, schemas.FLIGHTS)


def test_hhmm_parsing_and_hour(spark):
    df = _flights(spark, [{"CRSDepTime": t} for t in ["0", "59", "837", "0837", "2359", "5", None, "abc"]])
    got = rows(fl.clean_flights(df), "CRSDepTime", "CRSDepHour")
    assert got == sorted([(0, 0), (59, 0), (837, 8), (837, 8), (2359, 23), (5, 0)], key=repr)


def test_clean_flights_drops_rows_with_any_null(spark):
    df = _flights(spark, [{"CRSDepTime": "900"}, {"CRSDepTime": "900", "DepDel15": None},
                          {"CRSDepTime": "900", "OriginLatitude": None},
                          {"CRSDepTime": "900"}])
    out = fl.clean_flights(df)
    assert out.count() == 2  # repeated rows stay repeated
    assert out.columns == fl.CLEAN_FLIGHT_COLUMNS + ["CRSDepHour"]


def _weather(spark, data):
    cols = ["AirportCode", "Month", "Day", "Time", "WindSpeed", "SeaLevelPressure", "HourlyPrecip"]
    return spark.createDataFrame(data, "AirportCode string, Month int, Day int, Time int, "
                                       "WindSpeed string, SeaLevelPressure string, HourlyPrecip string").select(*cols)


def test_weather_markers_match_exactly(spark):
    w = _weather(spark, [("AAA", 10, 1, 851, None, "M", None),
                         ("AAA", 10, 1, 51, "M", None, "T"),
                         ("AAA", 10, 1, 2353, "m", " M", "0.02"),
                         ("AAA", 10, 1, 1200, "12", "30.01", "x")])
    got = rows(fl.clean_weather(w), "Hour", "WindSpeed", "SeaLevelPressure", "HourlyPrecip")
    approx = [tuple(None if v is None else round(v, 4) for v in r) for r in got]
    assert sorted(approx, key=repr) == sorted([(8, 0.0, 29.92, 0.0), (0, 0.005, None, 0.005),
                                               (23, None, None, 0.02), (12, 12.0, 30.01, None)],
                                              key=repr)


def test_gold_join_fan_out_year_ignored_and_missing_readings(spark):
    f = fl.clean_flights(_flights(spark, [
        {"CRSDepTime": "837"},                                  # two readings that hour
        {"CRSDepTime": "1015"},                                 # no reading
        {"CRSDepTime": "837", "OriginAirportCode": "CCC"},      # other airport
    ]))
    w = fl.clean_weather(_weather(spark, [
        ("AAA", 10, 1, 851, "5", "30.0", "0"),
        ("AAA", 10, 1, 830, "6", None, "0"),   # a second reading in the same hour
        ("AAA", 10, 2, 851, "7", "30.0", "0"),
        (None, 10, 1, 851, "8", "30.0", "0"),
    ]))
    gold = fl.flights_with_weather(f, w)
    assert gold.count() == 2
    assert gold.columns == fl.GOLD_COLUMNS
    left = fl.flights_with_weather(f, w, how="left")
    assert left.count() == 4
    assert left.where(F.col("WindSpeed").isNull()).count() == 2
