"""Incremental loads with Structured Streaming.

Every job reads landed files with a file stream source, keeps its progress
(and, for aggregations, its state) in a checkpoint folder, and runs with
``trigger(availableNow=True)``: each run processes the files that arrived
since the last run and stops.  A restart resumes from the checkpoint, so no
file is loaded twice and a run with no new files adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeworks.functions import epoch_ms_to_hour_start
from lakeworks.operators.joins import broadcast_allowed
from lakeworks.operators.keys import latest_per_key
from lakeworks.plans.lake import (ACCELEROMETER_SCHEMA, CURATED_SCHEMA, STEP_TRAINER_SCHEMA, consenting, paired_readings,
                                  readings_of)
from lakeworks.plans.music import songplays
from lakeworks.session import materialize, output_dir, read_table
from lakeworks.sinks.files import path_exists, write_parquet

#: Hashes of repeated keys that are sent to every task (8 bytes each); more are joined by a shuffle.
MAX_REPEATED_KEYS = 2_000_000


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``folder`` (optionally only names matching a glob).

    A micro-batch is bounded by a number of files or else by their size.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Stream of an input table's files: those of its folder, or the single file it is stored as."""
    folder, file = tables_dir.rstrip("/"), f"{name}.parquet"
    if all(f.endswith("/" + file) for f in read_table(spark, tables_dir, name).inputFiles()):
        return file_stream(spark, folder, schema, file)
    return file_stream(spark, f"{folder}/{file}", schema)


def _run_available(df: DataFrame, fmt: str, path: str, checkpoint: str) -> None:
    query = (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(path))
    query.awaitTermination()


# --------------------------------------------------------------------------- trust gate

def stream_trusted_readings(readings: DataFrame, customers: DataFrame, zone_dir: str, checkpoint: str) -> None:
    """Append arriving readings of consenting customers to the trusted zone (JSON files).

    ``readings`` is a stream and ``customers`` a static table; the semi join
    is a stream-static join, so no state is kept beyond file progress.
    """
    _run_available(readings_of(readings, consenting(customers)), "json", zone_dir, checkpoint)


def accelerometer_trusted_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming trust gate over the landed accelerometer table; returns the trusted zone."""
    zone = output_dir(spark, tables_dir, "streams", "accelerometer_trusted", "zone")
    checkpoint = output_dir(spark, tables_dir, "streams", "accelerometer_trusted", "checkpoint")
    readings = table_stream(spark, tables_dir, "accelerometer_landing", ACCELEROMETER_SCHEMA)
    stream_trusted_readings(readings, read_table(spark, tables_dir, "customer_landing"), zone, checkpoint)
    return spark.read.schema(ACCELEROMETER_SCHEMA).json(zone)


# --------------------------------------------------------------------------- research table

def stream_research_pairs(phones: DataFrame, devices: DataFrame, customers: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Append each pair of a device and a phone reading of one customer and millisecond once both have arrived.

    ``phones`` and ``devices`` are streams, ``customers`` is a static table.
    The two readings may arrive in any order, however far apart, so each side
    waits in the checkpointed state until its partner comes and no watermark
    drops any.  For long histories choose the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``), which holds the
    waiting readings on disk.
    """
    # A consenting customer with a phone reading is a curated one, so the join itself applies all gates.
    pairs = paired_readings(phones, consenting(customers), devices, customers)
    _run_available(pairs, "json", table_dir, checkpoint)


def research_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the curated research table up to date from the two landed streams; returns the table."""
    table = output_dir(spark, tables_dir, "streams", "research", "table")
    stream_research_pairs(table_stream(spark, tables_dir, "accelerometer_landing", ACCELEROMETER_SCHEMA),
                          table_stream(spark, tables_dir, "step_trainer_landing", STEP_TRAINER_SCHEMA),
                          read_table(spark, tables_dir, "customer_landing"), table,
                          output_dir(spark, tables_dir, "streams", "research", "checkpoint"))
    return spark.read.schema(CURATED_SCHEMA).json(table)


# --------------------------------------------------------------------------- clean log

def clean_event_log(spark: SparkSession, landing_dir: str, log_schema: StructType, clean_dir: str,
                    checkpoint: str, max_files_per_trigger: int | None = None,
                    max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Append every event of newly landed log files once, however often and late it is delivered again.

    Events are told apart by session and item number.  A second delivery may
    come at any time, so each micro-batch is compared with the whole clean
    log (see :func:`new_events`), of which only the keys are read.  A batch
    is written into its own ``batch_id`` folder, rewritten whole on a retry;
    earlier ones are never touched.  Returns the clean log.
    """
    stored = StructType([*log_schema.fields, StructField("batch_id", LongType())])

    def clean_log() -> DataFrame:
        if not path_exists(spark, clean_dir):
            return spark.createDataFrame([], stored)
        return spark.read.schema(stored).parquet(clean_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = clean_log().filter(F.col("batch_id") < batch_id)
        write_parquet(new_events(batch, earlier, ["sessionId", "itemInSession"]), f"{clean_dir}/batch_id={batch_id}")

    stream = file_stream(spark, landing_dir, log_schema, max_files_per_trigger=max_files_per_trigger,
                         max_bytes_per_trigger=max_bytes_per_trigger)
    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return clean_log().select(*log_schema.names)


def new_events(batch: DataFrame, earlier: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``earlier``, one per key.

    Few events are delivered again.  Hashes of the keys tell which may be,
    and only those rows are shuffled to be compared; all others pass through
    where they were read.
    """
    hashed = F.xxhash64(*key)
    keys = arriving = batch.select(hashed.alias("key_hash"))
    if not earlier.isEmpty():
        keys = arriving.unionAll(earlier.select(hashed.alias("key_hash")).join(arriving, "key_hash", "left_semi"))
    again = materialize(keys.groupBy("key_hash").agg(F.count(F.lit(1)).alias("times"))
                        .filter(F.col("times") > 1).select("key_hash"))
    if broadcast_allowed(again) and again.count() <= MAX_REPEATED_KEYS:
        again = F.broadcast(again)

    def repeated(rows: DataFrame, how: str = "left_semi") -> DataFrame:
        return rows.join(again, F.xxhash64(*[rows[c] for c in key]) == again["key_hash"], how)

    old = repeated(earlier.select(*key)).select(*[F.col(c).alias(f"old_{c}") for c in key])
    first = repeated(batch).dropDuplicates(key).join(old, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in key], "left_anti")
    return repeated(batch, "left_anti").unionByName(first)


# --------------------------------------------------------------------------- play fact

def incremental_fact_load(spark: SparkSession, landing_dir: str, log_schema: StructType, catalog: DataFrame,
                          fact_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                          max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Append the plays of newly landed log files to the fact table; earlier rows are never rewritten.

    Each file's plays become fact rows exactly as in the batch fact job
    (left join to the static catalogue), with their own event times even
    when they arrive late.  A backlog is taken ``max_bytes_per_trigger`` per
    micro-batch, so catching up never builds one huge batch, nor joins the
    catalogue again for every few small files; ``max_files_per_trigger``
    sets a number of files instead.  Returns the fact table.
    """
    stream = file_stream(spark, landing_dir, log_schema, max_files_per_trigger=max_files_per_trigger,
                         max_bytes_per_trigger=max_bytes_per_trigger)
    _run_available(songplays(stream, catalog), "parquet", fact_dir, checkpoint)
    return spark.read.parquet(fact_dir)


# --------------------------------------------------------------------------- hourly counts

def hourly_play_counts(spark: SparkSession, landing_dir: str, log_schema: StructType, counts_dir: str,
                       checkpoint: str, lateness: str = "48 hours",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Plays per event hour, kept correct for events up to ``lateness`` late.

    A watermarked one-hour window aggregate keeps per-hour counts in the
    checkpointed state store; hours older than the watermark are finalised
    and their state dropped.  The watermark assumes files arrive in hour
    order; a backlog landed all at once should be read in one batch (the
    default) or capped with ``max_files_per_trigger`` only when its files'
    modification times follow their hours.  Each micro-batch writes the hours it changed
    into its own ``batch_id`` partition (rewritten whole on a retry, so a
    replay cannot double count); the current count of an hour is the one
    written by its latest batch.
    """
    stream = file_stream(spark, landing_dir, log_schema, max_files_per_trigger=max_files_per_trigger)
    plays = stream.filter(F.col("page") == "NextSong").select(F.timestamp_millis("ts").alias("event_time"))
    counts = (plays.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("plays")))
    hourly = counts.select(epoch_ms_to_hour_start(F.unix_millis(F.col("window.start"))).alias("event_hour"),
                           "plays")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(counts_dir))

    query = (hourly.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_hourly_counts(spark, counts_dir)


def current_hourly_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The latest count written for each event hour."""
    updates = spark.read.parquet(counts_dir)
    return latest_per_key(updates, ["event_hour"], ["batch_id"], ["plays"]).select("event_hour", "plays")


def final_hourly_counts(spark: SparkSession, counts_dir: str, lateness_hours: int = 48) -> DataFrame:
    """Hours whose count can no longer change: they end ``lateness_hours`` or more before the newest hour."""
    counts = current_hourly_counts(spark, counts_dir)
    newest = counts.agg(F.max("event_hour")).first()[0]
    if newest is None:
        return counts
    cutoff = newest - dt.timedelta(hours=lateness_hours)
    return counts.filter(F.timestamp_add("HOUR", F.lit(1), F.col("event_hour")) <= F.lit(cutoff))


# Plays per event hour for the hours that end 48 hours or more before the newest hour with plays.
FINAL_HOURLY_COUNTS_SQL = """
WITH c AS (SELECT make_timestamp((ts // 3600000) * 3600000000) AS event_hour, count(*) AS plays
           FROM song_log WHERE page = 'NextSong' GROUP BY 1)
SELECT event_hour, plays FROM c
WHERE event_hour + INTERVAL 1 HOUR <= (SELECT max(event_hour) FROM c) - INTERVAL 48 HOUR
"""
