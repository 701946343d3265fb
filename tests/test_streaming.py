"""Streaming loads split over several runs end with the same rows as one batch job."""

import os

import pandas as pd
from pyspark.sql import functions as F

from lakeworks.plans.music import songplays
from lakeworks.session import read_table
from lakeworks.streaming.loads import (FINAL_HOURLY_COUNTS_SQL, final_hourly_counts, hourly_play_counts,
                                      incremental_fact_load, stream_trusted_readings)
from tests.oracle import assert_same_rows
from lakeworks.plans.lake import ACCELEROMETER_SCHEMA, consenting, readings_of


def _land(log_pdf, files, folder):
    for name in files:
        part = log_pdf[log_pdf["source_file"] == name]
        part.to_parquet(os.path.join(folder, os.path.basename(name) + ".parquet"), index=False)


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_fact_load_over_runs_equals_batch(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "song_log")
    catalog = read_table(spark, sf001, "song_catalog")
    pdf = pd.read_parquet(os.path.join(sf001, "song_log.parquet"))
    files = sorted(pdf["source_file"].unique())
    landing = tmp_path / "landing"
    landing.mkdir()
    fact_dir, checkpoint = str(tmp_path / "fact"), str(tmp_path / "checkpoint")
    _land(pdf, files[:300], str(landing))
    incremental_fact_load(spark, str(landing), log.schema, catalog, fact_dir, checkpoint, max_files_per_trigger=100)
    _land(pdf, files[300:], str(landing))
    result = incremental_fact_load(spark, str(landing), log.schema, catalog, fact_dir, checkpoint)
    # A run with no new files adds nothing.
    again = incremental_fact_load(spark, str(landing), log.schema, catalog, fact_dir, checkpoint)
    assert again.count() == result.count()
    assert _bag(result) == _bag(songplays(log, catalog))


def test_a_backlog_of_small_files_is_one_batch(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "song_log")
    landing, checkpoint = str(tmp_path / "landing"), tmp_path / "checkpoint"
    for _ in range(6):
        log.limit(200).repartition(200).write.mode("append").parquet(landing)
    fact = incremental_fact_load(spark, landing, log.schema, read_table(spark, sf001, "song_catalog"), str(tmp_path / "fact"), str(checkpoint))
    assert fact.count() > 0
    assert [f for f in os.listdir(checkpoint / "commits") if f.isdigit()] == ["0"]


def test_hourly_counts_with_late_files_equal_batch_counts(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "song_log")
    pdf = pd.read_parquet(os.path.join(sf001, "song_log.parquet"))
    files = sorted(pdf["source_file"].unique())
    landing = tmp_path / "landing"
    landing.mkdir()
    counts_dir, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    for chunk in (files[:200], files[200:450], files[450:]):
        _land(pdf, chunk, str(landing))
        result = hourly_play_counts(spark, str(landing), log.schema, counts_dir, checkpoint)
    plays = log.filter(F.col("page") == "NextSong")
    hour = F.timestamp_add("HOUR", F.floor(F.col("ts") / 3600000), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    expected = plays.groupBy(hour.alias("event_hour")).agg(F.count(F.lit(1)).alias("plays"))
    assert _bag(result) == _bag(expected)
    assert_same_rows(final_hourly_counts(spark, counts_dir), sf001, FINAL_HOURLY_COUNTS_SQL)
    final = _bag(final_hourly_counts(spark, counts_dir))
    newest = max(r[0] for r in _bag(expected))
    assert final and all(r in _bag(expected) for r in final)
    assert all((newest - r[0]).total_seconds() >= 49 * 3600 for r in final)


def test_trusted_readings_stream_resumes_without_duplicates(spark, sf001, tmp_path):
    readings = pd.read_parquet(os.path.join(sf001, "accelerometer_landing.parquet"))
    customers = read_table(spark, sf001, "customer_landing")
    landing = tmp_path / "landing"
    landing.mkdir()
    zone, checkpoint = str(tmp_path / "zone"), str(tmp_path / "checkpoint")
    halves = [readings.iloc[: len(readings) // 2], readings.iloc[len(readings) // 2:]]
    for i, half in enumerate(halves):
        half.to_parquet(str(landing / f"part-{i}.parquet"), index=False)
        stream = spark.readStream.schema(ACCELEROMETER_SCHEMA).parquet(str(landing))
        stream_trusted_readings(stream, customers, zone, checkpoint)
    got = spark.read.schema(ACCELEROMETER_SCHEMA).json(zone)
    expected = readings_of(read_table(spark, sf001, "accelerometer_landing"), consenting(customers))
    assert _bag(got) == _bag(expected)
