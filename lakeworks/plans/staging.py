"""Staging of the landed JSON event log and song files.

Landed files arrive dirty: key names in any case, numbers written as
strings or with a fraction, several objects on one line or one object over
several lines, texts cut off mid-object.  Staging turns every complete object
into one typed row and records every log line and song file that did not load
cleanly, with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import decimal_number, try_cast, whole_number
from lakeworks.session import output_dir, read_table
from lakeworks.sinks.files import write_parquet
from lakeworks.sources.text import (explode_json_objects, files_under, json_object_runs, json_objects,
                                    keys_and_values, leftover_after, value_ignoring_case,
                                    values_at_paths)

LOG_JSON_PREFIX = "log_json/"

# Staging columns of the event log and their types, in table order.
LOG_STAGING_COLUMNS = [
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
    ("itemInSession", "int"), ("lastName", "string"), ("length", "double"), ("level", "string"),
    ("location", "string"), ("method", "string"), ("page", "string"), ("registration", "bigint"),
    ("sessionId", "int"), ("song", "string"), ("status", "int"), ("ts", "bigint"),
    ("userAgent", "string"), ("userId", "string"),
]

# Staging columns of the song catalogue and their types, in table order.
SONG_STAGING_COLUMNS = [
    ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "double"), ("artist_longitude", "double"),
    ("artist_location", "string"), ("artist_name", "string"), ("song_id", "string"), ("title", "string"),
    ("duration", "double"), ("year", "int"),
]

# Ordered JSON paths mapping the raw log to the staging columns (exact key names).
LOG_JSON_PATHS = [f"$.{name}" for name, _ in LOG_STAGING_COLUMNS]


def convert(text: Column, to_type: str) -> Column:
    """Raw JSON value text to a staging type; NULL when it cannot convert."""
    if to_type in ("int", "bigint"):
        return whole_number(text, to_type)
    if to_type == "double":
        return decimal_number(text)
    return text


def log_objects(lines: DataFrame) -> DataFrame:
    """Complete objects of the landed log lines with their lower-cased keys and values (``kv``)."""
    objs = explode_json_objects(files_under(lines, LOG_JSON_PREFIX))
    return objs.withColumn("kv", keys_and_values(F.col("obj")))


def staged_rows(objects: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of ``columns`` and the path, one per parsed object; keys match columns ignoring case."""
    parsed = objects.filter(F.col("kv.k").isNotNull())
    cols = [convert(value_ignoring_case(F.col("kv"), name), t).alias(name) for name, t in columns]
    return parsed.select(*cols, "path")


def staged_events(objects: DataFrame) -> DataFrame:
    """Typed staging rows of the event log, one per parsed object."""
    return staged_rows(objects, LOG_STAGING_COLUMNS)


def _object_faults(kv: Column, columns: list[tuple[str, str]]) -> Column:
    """Reasons a parsed object (:func:`keys_and_values`) does not load cleanly; empty when it loads."""
    checks = [F.when(kv["k"].isNull(), F.lit("malformed JSON object"))]
    for name, t in columns:
        if t == "string":
            continue
        raw = value_ignoring_case(kv, name)
        checks.append(F.when(raw.isNotNull() & convert(raw, t).isNull(), F.lit(f"value of {name} is not {t}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def faulty_texts(texts: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Rows whose JSON ``text`` does not load cleanly into ``columns``, with a ``reason`` column added.

    A text is rejected when something other than complete objects remains
    in it (a cut-off or malformed tail) or when an object fails to parse or
    holds a value that does not convert.  Blank texts are skipped.  Each
    text is judged on its own, so this is a narrow map with no shuffle.
    """
    kept = texts.columns
    runs = json_object_runs(F.col("text"))
    tail = F.when(leftover_after(F.col("text"), runs) != "",
                  F.array(F.lit("cut-off or malformed JSON after the complete objects")))
    parsed = F.transform(runs, lambda o: keys_and_values(F.trim(o)))
    faults = F.flatten(F.transform(F.col("parsed"), lambda kv: _object_faults(kv, columns)))
    reasons = F.array_distinct(F.concat(F.coalesce(F.col("tail"), F.array().cast("array<string>")), faults))
    return (texts.filter(F.col("text").rlike(r"\S"))
            .select(*kept, parsed.alias("parsed"), tail.alias("tail"))
            .select(*kept, reasons.alias("reasons"))
            .filter(F.size("reasons") > 0)
            .select(*kept, F.concat_ws("; ", "reasons").alias("reason")))


def load_rejects(lines: DataFrame) -> DataFrame:
    """Log lines that did not load cleanly: ``path, line_no, text, reason``."""
    return faulty_texts(files_under(lines, LOG_JSON_PREFIX).select("path", "line_no", "text"), LOG_STAGING_COLUMNS)


def log_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List landed JSON log lines that did not load cleanly, with file, line number and reason."""
    return load_rejects(read_table(spark, tables_dir, "landing_lines"))


def stage_log_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed JSON log into the typed staging table (replaced each run) and record rejects."""
    lines = read_table(spark, tables_dir, "landing_lines")
    staged_path = output_dir(spark, tables_dir, "staging", "events")
    write_parquet(staged_events(log_objects(lines)), staged_path)
    write_parquet(load_rejects(lines), output_dir(spark, tables_dir, "staging", "events_rejects"))
    return spark.read.parquet(staged_path)


def file_texts(lines: DataFrame) -> DataFrame:
    """Whole text of each small landed file, its lines in order: ``path, text``."""
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    return lines.groupBy("path").agg(F.array_join(F.transform(in_order, lambda x: x["text"]), "\n").alias("text"))


def staged_songs(files: DataFrame) -> DataFrame:
    """Typed song rows, one per complete object of the song files (:func:`file_texts`)."""
    objects = files.select("path", F.explode(json_objects(F.col("text"))).alias("obj"))
    return staged_rows(objects.withColumn("kv", keys_and_values(F.col("obj"))), SONG_STAGING_COLUMNS)


def stage_song_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed song files into the typed song staging table (replaced each run) and record rejects."""
    files = file_texts(read_table(spark, tables_dir, "song_files"))
    staged_path = output_dir(spark, tables_dir, "staging", "songs")
    write_parquet(staged_songs(files), staged_path)
    write_parquet(faulty_texts(files, SONG_STAGING_COLUMNS), output_dir(spark, tables_dir, "staging", "songs_rejects"))
    return spark.read.parquet(staged_path)


def staged_by_paths(lines: DataFrame, json_paths: list[str] | None = None) -> DataFrame:
    """Staging by an ordered list of JSON paths: the n-th path fills the n-th staging column.

    Paths may lead into nested objects and arrays and match key names
    exactly; values convert as in :func:`staged_events`.  The list becomes one
    schema, so each object is parsed once.
    """
    paths = json_paths or LOG_JSON_PATHS
    if len(paths) != len(LOG_STAGING_COLUMNS):
        raise ValueError("one JSON path is needed per staging column")
    objs = explode_json_objects(files_under(lines, LOG_JSON_PREFIX))
    parsed, values = values_at_paths(F.col("obj"), paths)
    cols = [convert(value(F.col("parsed")), t).alias(name)
            for value, (name, t) in zip(values, LOG_STAGING_COLUMNS, strict=True)]
    return objs.select("path", parsed.alias("parsed")).select(*cols, "path")


def stage_log_json_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the JSON log by mapping the ordered JSON path list to the staging columns."""
    lines = read_table(spark, tables_dir, "landing_lines")
    return staged_by_paths(lines)
