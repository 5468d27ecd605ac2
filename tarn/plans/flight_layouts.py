"""Which storage layout makes which flight report cheap?

The flight table is stored as delimited text, as Parquet, as Parquet divided by
flight date, and as Parquet with rows of similar date and delay kept together.
Each report runs on each copy, and Spark's task metrics say what it read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import layout, measure
from tarn.plans import flights as fl
from tarn.session import work_dir
from tarn.sources import files

DATE = ["Year", "Month", "DayofMonth"]

# Each report and the column of its answer that is added up for comparison.
REPORTS = {
    "q1": (fl.count_flights, "flights"),
    "q2": (fl.delay_stats, "maxdelay"),
    "q3": (fl.delays_per_origin, "total_delays"),
    "q4": (fl.count_name_matches, "matches"),
    "q5": (fl.delays_on_day, "total_delays"),
    "q6": (fl.delays_in_months, "total_delays"),
}


def store_layouts(spark: SparkSession, flights: DataFrame, base: str, file_bytes: int = layout.DEFAULT_TARGET_BYTES) -> dict[str, DataFrame]:
    """Store the table in every layout; how to read each of them."""
    files.csv_sink(flights, f"{base}/csv")
    files.write_overwrite(flights, f"{base}/parquet")
    files.write_partitioned(flights, f"{base}/partitioned", DATE)
    count = max(8, layout.files_for(spark, f"{base}/parquet", file_bytes))
    layout.write_clustered(flights, [*DATE[1:], "DepDelay"], count, f"{base}/zordered")
    # Vectored reads run in threads of their own, whose bytes no task reports.
    counted = spark.read.option("parquet.hadoop.vectored.io.enabled", False)
    return {"csv": spark.read.schema(flights.schema).option("header", True).csv(f"{base}/csv"),
            **{name: counted.parquet(f"{base}/{name}") for name in ("parquet", "partitioned", "zordered")}}


def compare_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, total and bytes read of each report in each layout."""
    base = work_dir(spark, "flight_layouts")
    copies = store_layouts(spark, fl.flights(spark, root), f"{base}/tables")
    answers = []
    with measure.event_log(spark, f"{base}/events"):
        for name, rows in copies.items():
            for report, (run, column) in REPORTS.items():
                spark.sparkContext.setJobGroup(f"{name} {report}", f"{report} on {name}")
                path = f"{base}/answers/{name}/{report}"
                run(rows).write.parquet(path)
                answers.append((name, report, path, column))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    found = reduce(DataFrame.unionByName, (
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("result_rows"), F.coalesce(F.sum(column), F.lit(0)).alias("total"))
        .select(F.lit(name).alias("layout"), F.lit(report).alias("report"), "result_rows", "total")
        for name, report, path, column in answers))
    read = measure.bytes_read(spark, f"{base}/events")
    return (found.join(read, F.concat_ws(" ", "layout", "report") == F.col("job_group"), "left")
            .select("layout", "report", "result_rows", "total", F.coalesce("bytes_read", F.lit(0)).alias("bytes_read")))


# Without the bytes, which depend on the files.
COMPARE_LAYOUTS_SQL = "".join(f"""{'UNION ALL' * bool(k)}
SELECT layout, '{report}' AS report, count(*) AS result_rows, CAST(coalesce(sum({column}), 0) AS BIGINT) AS total
FROM ({sql}), (SELECT unnest(['csv', 'parquet', 'partitioned', 'zordered']) AS layout) GROUP BY 1
""" for k, (report, column, sql) in enumerate([
    ("q1", "flights", fl.FLIGHT_COUNT_SQL), ("q2", "maxdelay", fl.DELAY_STATS_BY_AIRPORT_SQL),
    ("q3", "total_delays", fl.DELAYS_BY_AIRPORT_SQL), ("q4", "matches", fl.AIRPORT_NAME_MATCH_COUNT_SQL),
    ("q5", "total_delays", fl.DELAYS_BY_AIRPORT_DAY_SQL), ("q6", "total_delays", fl.DELAYS_BY_AIRPORT_TWO_MONTHS_SQL)]))
