"""Bike-share trip load and duration facts.

The trip export gives durations as text such as ``"2,514.5"`` (seconds, one
decimal, thousands separated by commas).  The load replaces the trips table,
refuses an empty load, and summarises durations per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import try_cast
from lakeworks.operators.quality import DataQualityError
from lakeworks.session import output_dir, read_table
from lakeworks.sinks.files import current_dir, replace_if_filled, write_parquet
from lakeworks.sources.text import csv_field_count, csv_fields, strip_line_end

# Columns of the trips table and their types, in the order of the landed CSV fields.
TRIP_COLUMNS = [
    ("trip_id", "bigint"), ("start_time", "timestamp_ntz"), ("end_time", "timestamp_ntz"), ("bikeid", "int"),
    ("tripduration", "double"), ("from_station_id", "int"), ("from_station_name", "string"), ("to_station_id", "int"),
    ("to_station_name", "string"), ("usertype", "string"), ("gender", "string"), ("birthyear", "int"),
]
# How a value of each type is written; durations may have commas between thousands.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DURATION = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"


def duration_seconds(text: str | Column) -> Column:
    """Duration text with thousands separators to seconds as a double."""
    c = F.col(text) if isinstance(text, str) else text
    return try_cast(F.regexp_replace(c, ",", ""), "double")


def facts_calculator(df: DataFrame, fact_column: str, groupby_column: str) -> DataFrame:
    """Longest, shortest and mean value of ``fact_column`` per ``groupby_column`` (true mean)."""
    v = F.col(fact_column)
    return df.groupBy(groupby_column).agg(F.max(v).alias(f"max_{fact_column}"),
                                          F.min(v).alias(f"min_{fact_column}"),
                                          F.avg(v).alias(f"average_{fact_column}"))


def load_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the trip export into the trips table (replacing it), typed.

    An empty export fails and leaves the old table as it is.
    """
    trips = read_table(spark, tables_dir, "bike_trips").withColumn("tripduration", duration_seconds("tripduration"))
    path = output_dir(spark, tables_dir, "trips", "trips")
    if not replace_if_filled(trips, path)["rows"]:
        raise DataQualityError("data quality checks failed: trips_has_rows")
    return spark.read.parquet(current_dir(path))


def _trip_value(text: Column, to_type: str) -> Column:
    """One CSV field as a value of its column, NULL when it does not fit."""
    if to_type == "double":
        return F.when(text.rlike(DURATION), duration_seconds(text))
    if to_type == "string":
        return text
    return F.when(text.rlike(TIME if to_type == "timestamp_ntz" else WHOLE_NUMBER), try_cast(text, to_type))


def parsed_trip_lines(lines: DataFrame) -> DataFrame:
    """Data lines of landed trip files with their typed columns and the ``reasons`` why they do not fit.

    Line 1 of each file is its header.  ``reasons`` is empty for a line with
    one field per column whose every non-empty value fits.  Empty fields are
    NULL.  Lines are judged one by one, without a shuffle.
    """
    line = strip_line_end(F.coalesce("text", F.lit("")))
    names = [name for name, _ in TRIP_COLUMNS]
    split = lines.filter(F.col("line_no") > 1).select(
        "path", "line_no", "text", csv_fields(line, names).alias("f"), csv_field_count(line).alias("n"))
    raw = {name: F.nullif(F.col("f")[name], F.lit("")) for name in names}
    typed = split.select("path", "line_no", "text", "n", *[raw[n].alias(f"raw_{n}") for n in names],
                         *[_trip_value(raw[n], t).alias(n) for n, t in TRIP_COLUMNS])
    faults = [F.when(F.col("n") != len(names), F.format_string(f"%d fields instead of {len(names)}", "n"))]
    faults += [F.when(F.col(f"raw_{n}").isNotNull() & F.col(n).isNull(), F.lit(f"value of {n} is not {t}"))
               for n, t in TRIP_COLUMNS if t != "string"]
    return typed.select("path", "line_no", "text", *names, F.array_compact(F.array(*faults)).alias("reasons"))


def trip_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed trip CSV files into a typed trips table (replaced each run); set unfit lines aside.

    Each reject is stored with its file, line number, text and reason.
    """
    parsed = parsed_trip_lines(read_table(spark, tables_dir, "trip_files"))
    path = output_dir(spark, tables_dir, "trips", "trips_from_files")
    write_parquet(parsed.filter(F.size("reasons") == 0).select(*[n for n, _ in TRIP_COLUMNS]), path)
    rejects = parsed.filter(F.size("reasons") > 0)
    write_parquet(rejects.select("path", "line_no", "text", F.concat_ws("; ", "reasons").alias("reason")),
                  output_dir(spark, tables_dir, "trips", "trips_from_files_rejects"))
    return spark.read.parquet(path)


def _facts(spark: SparkSession, tables_dir: str, groupby_column: str) -> DataFrame:
    trips = load_trips(spark, tables_dir)
    path = output_dir(spark, tables_dir, "trips", f"trip_facts_by_{groupby_column}")
    write_parquet(facts_calculator(trips, "tripduration", groupby_column), path)
    return spark.read.parquet(path)


def trip_duration_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load trips, check they exist, and write longest, shortest and mean duration per bike."""
    return _facts(spark, tables_dir, "bikeid")


_DURATION = "TRY_CAST(replace(tripduration, ',', '') AS DOUBLE)"
TRIP_DURATION_FACTS_SQL = f"""
SELECT bikeid, max({_DURATION}) AS max_tripduration, min({_DURATION}) AS min_tripduration,
       avg({_DURATION}) AS average_tripduration FROM bike_trips GROUP BY 1
"""


def station_trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same duration facts grouped by start station."""
    return _facts(spark, tables_dir, "from_station_id")


STATION_TRIP_FACTS_SQL = TRIP_DURATION_FACTS_SQL.replace("bikeid", "from_station_id")


def station_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per (start station, end station) with the mean duration; round trips flagged."""
    trips = read_table(spark, tables_dir, "bike_trips")
    return (trips.groupBy("from_station_id", "to_station_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(duration_seconds("tripduration")).alias("average_tripduration"))
            .withColumn("round_trip", F.col("from_station_id") == F.col("to_station_id")))


STATION_ROUTES_SQL = f"""
SELECT from_station_id, to_station_id, count(*) AS trips, avg({_DURATION}) AS average_tripduration,
       from_station_id = to_station_id AS round_trip
FROM bike_trips GROUP BY 1, 2
"""
