"""Jobs follow their input: results after a change, on empty input, and on odd values."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeworks.functions.columns import decimal_number, whole_number
from lakeworks.operators.quality import DataQualityError
from lakeworks.plans import music, rental, ssb, trips
from lakeworks.session import read_table
from lakeworks.sources.text import json_leftover, json_objects
from lakeworks.streaming import loads


def copy_tables(source, target, *names):
    os.makedirs(target, exist_ok=True)
    for name in names:
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return str(target)


def replace_table(source, tables, name, keep):
    """Write the rows of ``source`` that pass ``keep`` over the copy in ``tables``."""
    rows = pq.read_table(os.path.join(source, f"{name}.parquet")).filter(keep)
    pq.write_table(rows, os.path.join(tables, f"{name}.parquet"))


def test_same_dist_report_follows_replaced_lines(spark, sf0001, tmp_path):
    tables = copy_tables(sf0001, tmp_path / "t", "lineitem", "orders", "part", "supplier", "customer", "nation", "region")
    before = ssb.ssb_same_dist(spark, tables).count()
    replace_table(sf0001, tables, "lineitem", pc.field("l_orderkey") < 300)
    rounded = lambda df: sorted((str(day), round(value, 2)) for day, value in df.collect())
    after = rounded(ssb.ssb_same_dist(spark, tables))
    assert after == rounded(ssb.ssb_same_dist(spark, tables, layout="plain"))
    assert 0 < len(after) < before


def test_star_build_keeps_customers_without_a_nation(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    counts = dict(ssb.ssb_star_build(spark, odd).collect())
    for name in ("supplier", "customer", "part"):
        assert counts[name] == read_table(spark, odd, name).count()


def test_backfill_empties_hours_without_plays(spark, sf0001, tmp_path):
    tables = copy_tables(sf0001, tmp_path / "t", "song_log", "song_catalog")
    first = music.backfill_hour_range(spark, tables).count()
    replace_table(sf0001, tables, "song_log", ~pc.match_substring(pc.field("source_file"), "2026-11-11-"))
    again = music.backfill_hour_range(spark, tables).count()
    assert 0 < again < first
    assert music.backfill_hour_range(spark, tables, "2020-01-01 00:00", "2020-01-02 00:00").count() == 0


def test_size_check_passes_then_notices_new_users(spark, sf0001, tmp_path):
    tables = copy_tables(sf0001, tmp_path / "t", "song_log", "song_catalog")
    assert music.catalogue_size_check(spark, tables).filter("passed").count() == 2
    log = read_table(spark, sf0001, "song_log").toPandas()
    log.loc[log.index[log["userId"] != ""][0], "userId"] = "999999"
    log.to_parquet(os.path.join(tables, "song_log.parquet"))
    with pytest.raises(DataQualityError):
        music.catalogue_size_check(spark, tables, expected_songs=1)


def test_empty_trip_export_leaves_the_old_trips(spark, sf0001, tmp_path):
    tables = copy_tables(sf0001, tmp_path / "t", "bike_trips")
    loaded = trips.load_trips(spark, tables).count()
    replace_table(sf0001, tables, "bike_trips", pc.field("trip_id") < -1)
    with pytest.raises(DataQualityError):
        trips.load_trips(spark, tables)
    assert loaded == spark.read.parquet(trips.output_dir(spark, tables, "trips", "trips")).count()


def test_sensor_stream_reads_a_folder_of_parts(spark, sf0001, tmp_path):
    tables = copy_tables(sf0001, tmp_path / "t", "customer_landing")
    readings = read_table(spark, sf0001, "accelerometer_landing")
    readings.filter("timeStamp % 2 = 0").write.parquet(f"{tables}/accelerometer_landing.parquet")
    first = loads.accelerometer_trusted_stream(spark, tables).count()
    readings.filter("timeStamp % 2 = 1").write.mode("append").parquet(f"{tables}/accelerometer_landing.parquet")
    both = loads.accelerometer_trusted_stream(spark, tables).count()
    assert 0 < first < both == loads.accelerometer_trusted_stream(spark, sf0001).count()


def test_cube_by_unions_of_nothing(spark, monkeypatch):
    none = spark.createDataFrame([], "month int, country string, amount decimal(18,2)")
    monkeypatch.setattr(rental, "store_country_payments", lambda *_: none)
    assert rental.revenue_cube_by_unions(spark, "").count() == 0


def test_number_text(spark):
    texts = ["12.5d", "12.5", "1E+00003", " 7 ", "1E99999999999", "x", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_number("t"), whole_number("t")).collect()
    assert [r[0] for r in got] == [None, 12.5, 1000.0, 7.0, float("inf"), None, None]
    assert [r[1] for r in got] == [None, None, 1000, 7, None, None, None]


def test_nested_objects_and_white_space_after_them(spark):
    line = '{"a": {"b": {"c": "}{"}}, "d": [{"e": 1}]}{"f": 2}\t\r'
    row = spark.createDataFrame([(line,)], "t string").select(json_objects(F.col("t")), json_leftover(F.col("t"))).first()
    assert row[0] == ['{"a": {"b": {"c": "}{"}}, "d": [{"e": 1}]}', '{"f": 2}'] and row[1] == ""
