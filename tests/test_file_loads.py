"""Loads of landed song, trip and ticket files, and the warehouse built from landed files."""

import csv
import datetime as dt
import gzip
import json
import os

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from lakeworks.operators.quality import DataQualityError
from lakeworks.plans import music, staging, tickets, trips
from lakeworks.session import output_dir, read_table
from lakeworks.streaming.loads import clean_event_log
from tests.oracle import duckdb_rows


def _song_files(tables_dir):
    """Decoded object of every complete song file and the paths of the others."""
    frame = pd.read_parquet(os.path.join(tables_dir, "song_files.parquet")).sort_values(["path", "line_no"])
    whole, cut = {}, set()
    for path, lines in frame.groupby("path")["text"]:
        try:
            whole[path] = {k.lower(): v for k, v in json.loads("\n".join(lines)).items()}
        except json.JSONDecodeError:
            cut.add(path)
    return whole, cut


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_song_files_stage_like_a_json_decoder(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    whole, cut = _song_files(tables)
    got = {r["path"]: r.asDict() for r in staging.stage_song_json(spark, tables).collect()}
    assert got.keys() == whole.keys() and cut
    types = {"int": int, "double": float, "string": str}
    for path, obj in whole.items():
        for name, kind in staging.SONG_STAGING_COLUMNS:
            value = obj.get(name)
            assert got[path][name] == (None if value is None else types[kind](value)), (path, name)
    rejects = spark.read.parquet(output_dir(spark, tables, "staging", "songs_rejects"))
    assert cut == {r["path"] for r in rejects.collect()}


def test_song_file_over_several_lines_and_odd_values(spark):
    # Made-up song files.
    rows = [("a.json", 2, '"title": "x } {", "year": "2001",'), ("a.json", 1, "{"), ("a.json", 3, '"DURATION": "1.5"}'),
            ("b.json", 1, '{"title": "", "year": "soon"}'), ("c.json", 1, '{"title": "cut'), ("d.json", 1, "")]
    files = staging.file_texts(spark.createDataFrame(rows, "path string, line_no int, text string"))
    got = {r["path"]: (r["title"], r["year"], r["duration"]) for r in staging.staged_songs(files).collect()}
    assert got == {"a.json": ("x } {", 2001, 1.5), "b.json": ("", None, None)}
    reasons = {r["path"]: r["reason"] for r in staging.faulty_texts(files, staging.SONG_STAGING_COLUMNS).collect()}
    assert reasons == {"b.json": "value of year is not int",
                       "c.json": "cut-off or malformed JSON after the complete objects"}


def _trip(fields):
    """Typed values of one CSV record, or None when it does not fit the trips table."""
    if len(fields) != len(trips.TRIP_COLUMNS):
        return None
    out = []
    for value, (_, kind) in zip(fields, trips.TRIP_COLUMNS):
        try:
            if value == "":
                out.append(None)
            elif kind in ("int", "bigint"):
                out.append(int(value))
            elif kind == "double":
                out.append(float(value.replace(",", "")))
            elif kind == "timestamp_ntz":
                out.append(dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S"))
            else:
                out.append(value)
        except ValueError:
            return None
    return tuple(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trip_files_load_like_a_csv_reader(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = pd.read_parquet(os.path.join(tables, "trip_files.parquet"))
    data = lines[lines["line_no"] > 1]["text"]
    expected = [_trip(next(csv.reader([text]))) for text in data]
    got = trips.trip_csv_load(spark, tables)
    assert [n for n, _ in trips.TRIP_COLUMNS] == got.columns
    loaded = sorted((t for t in expected if t is not None), key=repr)
    assert sorted(map(tuple, got.collect()), key=repr) == loaded
    rejects = spark.read.parquet(output_dir(spark, tables, "trips", "trips_from_files_rejects"))
    assert rejects.count() == expected.count(None) > 0
    assert rejects.filter("reason = '' or line_no is null or path is null").count() == 0


def test_trip_lines_that_do_not_fit(spark):
    # Made-up trip lines.
    good = '7,2026-11-01 10:00:00,2026-11-01 10:10:00,3,"1,463.0",5," A ""B"", C ",6,D,,,'
    bad = {"1,46.0": "value of tripduration is not double", "n/a": "value of tripduration is not double"}
    rows = [("t.csv", 1, "header"), ("t.csv", 2, good), ("t.csv", 3, good.replace("2026-11-01 10:00", "2026-02-30 10:00")),
            ("t.csv", 4, good.replace("7,", "99999999999999999999,", 1)), ("t.csv", 5, ""), ("t.csv", 6, good + ",x")]
    rows += [("t.csv", 7 + i, good.replace("1,463.0", d)) for i, d in enumerate(bad)]
    parsed = trips.parsed_trip_lines(spark.createDataFrame(rows, "path string, line_no int, text string"))
    got = {r["line_no"]: r for r in parsed.collect()}
    assert {n: r["reasons"] for n, r in got.items()} == {
        2: [], 3: ["value of start_time is not timestamp_ntz"], 4: ["value of trip_id is not bigint"],
        5: ["1 fields instead of 12"], 6: ["13 fields instead of 12"],
        **{7 + i: [reason] for i, reason in enumerate(bad.values())}}
    assert (got[2]["tripduration"], got[2]["from_station_name"], got[2]["gender"]) == (1463.0, ' A "B", C ', None)


def test_ticket_parts_load_with_quotes_in_names(spark, tmp_path):
    # Made-up ticket lines.
    for name, line in (("part-0", '1;2;3;1;Box "A", left;N;31;;258.64'), ("part-1", "2;2;8;3;Loge;J;39;167;9.88"),
                       ("contents", "part-0")):
        with gzip.open(tmp_path / f"{name}.csv.gz", "wt", encoding="utf-8") as out:
            out.write(line + "\n")
    got = tickets.load_tickets(spark, f"{tmp_path}/part-*", f"{tmp_path}/table").orderBy("id").collect()
    assert [(r["id"], r["seat_section"], r["ticketholder_id"], str(r["ticket_price"])) for r in got] == [
        (1.0, 'Box "A", left', None, "258.64"), (2.0, "Loge", 167.0, "9.88")]


def test_warehouse_from_files_repeats_its_counts(spark, sf0001):
    first = {r["table_name"]: r["row_count"] for r in music.warehouse_load_from_files(spark, sf0001).collect()}
    log, songs = staging.stage_log_json(spark, sf0001), staging.stage_song_json(spark, sf0001)
    expected = {name: df.count() for name, df in music.warehouse_tables(log, songs).items()}
    assert first == {"staging_events": log.count(), "staging_songs": songs.count(), **expected}
    assert first == {r["table_name"]: r["row_count"] for r in music.warehouse_load_from_files(spark, sf0001).collect()}


def test_warehouse_from_files_fails_when_songs_are_lost(spark, sf0001, monkeypatch):
    monkeypatch.setattr(music, "songs_table", lambda catalog: catalog.select(
        "song_id", "title", "artist_id", "year", "duration").limit(1))
    with pytest.raises(DataQualityError, match="songs_match_staging"):
        music.warehouse_load_from_files(spark, sf0001)


def test_clean_log_keeps_each_event_once_over_several_runs(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "song_log")
    landing, clean, progress = (f"{tmp_path}/{name}" for name in ("landing", "clean", "progress"))
    for part in (log.filter("ts % 2 = 0"), log, log.limit(50)):
        part.write.mode("append").parquet(landing)
        got = clean_event_log(spark, landing, log.schema, clean, progress)
    _, expected = duckdb_rows(sf0001, "SELECT DISTINCT * FROM song_log")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_clean_log_knows_its_events_without_a_second_copy(spark, tmp_path):
    """Made-up events: keys may be NULL, and an event may come again in its own or a later delivery."""
    schema = StructType.fromDDL("sessionId int, itemInSession int, page string")
    landing, clean, progress = (f"{tmp_path}/{name}" for name in ("landing", "clean", "progress"))
    for rows in ([(1, 1, "Home"), (1, 2, "Home"), (1, 1, "Home"), (None, 1, "Help")], [(1, 2, "Home"), (2, 1, "Home"), (None, 1, "Help"), (None, None, "Help")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        got = clean_event_log(spark, landing, schema, clean, progress)
    assert sorted(map(tuple, got.collect()), key=repr) == [
        (1, 1, "Home"), (1, 2, "Home"), (2, 1, "Home"), (None, 1, "Help"), (None, None, "Help")]
    assert not os.path.exists(f"{progress}/state")
