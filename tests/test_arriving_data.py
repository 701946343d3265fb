"""Data that arrives in pieces: two streams that wait for each other, and files without line breaks."""

import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeworks.plans import lake, staging
from lakeworks.session import read_table
from lakeworks.sources.json_files import read_concatenated_json
from lakeworks.sources.text import path_steps
from lakeworks.streaming import loads
from tests.oracle import assert_same_rows


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_research_pairs_wait_for_the_later_side(spark, sf0001, tmp_path):
    phones, devices = (pq.read_table(os.path.join(sf0001, f"{t}.parquet")) for t in ("accelerometer_landing", "step_trainer_landing"))
    third = phones.num_rows // 3
    half = devices.num_rows // 2
    # The device readings of a pair come up to two runs before or after the phone's.
    arrivals = [(phones[:third], devices[half:]), (phones[2 * third:], devices[:0]), (phones[third:2 * third], devices[:half])]
    for name in ("phones", "devices"):
        (tmp_path / name).mkdir()
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    customers = read_table(spark, sf0001, "customer_landing")
    for run, parts in enumerate([*arrivals, None]):
        if parts:
            for name, rows in zip(("phones", "devices"), parts, strict=True):
                pq.write_table(rows, tmp_path / name / f"{run}.parquet")
        loads.stream_research_pairs(loads.file_stream(spark, str(tmp_path / "phones"), lake.ACCELEROMETER_SCHEMA),
                                    loads.file_stream(spark, str(tmp_path / "devices"), lake.STEP_TRAINER_SCHEMA),
                                    customers, table, checkpoint)
    got = spark.read.schema(lake.CURATED_SCHEMA).json(table)
    assert got.count() > 0
    assert_same_rows(got, sf0001, lake.MACHINE_LEARNING_CURATED_SQL)


def test_one_line_is_shared_by_many_tasks(spark, tmp_path):
    """Invented records; some strings hold braces, quotes and backslashes."""
    odd = ["plain", "}{", 'a"}{"b', "\\}{\\", "}{}{", 'end}{', "", "{", "é}{é"]
    files = {name: [{"id": i, "name": odd[(i * 7 + n) % len(odd)] * (i % 3 + 1)} for i in range(n)]
             for name, n in (("long", 900), ("short", 1), ("none", 0))}
    for name, records in files.items():
        text = "".join(json.dumps(r, ensure_ascii=False, separators=(",", ":")) for r in records)
        (tmp_path / f"{name}.json").write_text(text + ('{"id":-1,"name":"cut}{' if name == "long" else ""))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2000")
    try:
        assert spark.read.option("lineSep", "}{").text(str(tmp_path)).rdd.getNumPartitions() > 5
        texts = [r["text"] for r in read_concatenated_json(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set(key, before)
    whole = [t for t in texts if t and '"id":-1' not in t]
    want = [r for records in files.values() for r in records]
    order = lambda rows: sorted(rows, key=lambda r: (r["id"], r["name"]))
    assert order(map(json.loads, whole)) == order(want) and len([t for t in texts if '"id":-1' in t]) == 1


def test_path_lists_reach_nested_values(spark):
    names = [n for n, _ in staging.LOG_STAGING_COLUMNS]
    paths = [f"$.{n}" for n in names]
    paths[names.index("artist")], paths[names.index("song")] = "$.play.by[1].name", "$['play'].title"
    paths[names.index("ts")] = "$.times[0]"
    lines = [{"play": {"by": [{"name": "x"}, {"name": "Ann"}], "title": "Song, \"A\""}, "times": ["1793491234567.0"], "level": "paid", "Level": "free"},
             {"play": {"by": []}, "times": None, "itemInSession": "3"}]
    rows = [("log_json/a.json", i, json.dumps(line)) for i, line in enumerate(lines)]
    got = staging.staged_by_paths(spark.createDataFrame(rows, "path string, line_no int, text string"), paths)
    assert bag(got.select("artist", "song", "ts", "level", "itemInSession")) == [
        ("Ann", 'Song, "A"', 1793491234567, "paid", None), (None, None, None, None, 3)]
    assert path_steps("$.a['b c'][2].d") == ["a", "b c", 2, "d"]
    for bad in ("a.b", "$", "$.a..b", "$.a[x]"):
        with pytest.raises(ValueError):
            path_steps(bad)


def test_path_list_stages_what_exact_keys_give(spark, sf0001):
    lines = read_table(spark, sf0001, "landing_lines")
    exact = staging.staged_by_paths(lines).filter(F.col("userId").isNotNull())
    assert 0 < exact.count() and exact.exceptAll(staging.staged_events(staging.log_objects(lines)).select(exact.columns)).count() == 0


def test_withdrawn_customers_leave_every_zone(spark, sf0001):
    report = {r["zone_table"]: tuple(r)[1:] for r in lake.research_withdrawal(spark, sf0001).collect()}
    assert len(report) == 5 and all(b == removed + left for b, removed, left in report.values())
    customers = read_table(spark, sf0001, "customer_landing").toPandas()
    consents = customers["shareWithResearchAsOfDate"].fillna(0) != 0
    gone = set(customers["email"][~consents])
    assert report["customer_trusted"] == (consents.sum(), (consents & customers["email"].isin(gone)).sum(),
                                          (consents & ~customers["email"].isin(gone)).sum())
    phones = pd.read_parquet(os.path.join(sf0001, "accelerometer_landing.parquet"))
    stay = set(customers["email"][consents]) - gone
    assert report["accelerometer_trusted"][2] == phones["user"].isin(stay).sum()
    assert {r[0] for r in spark.read.json(lake.zone_path(spark, sf0001, "machine_learning", "curated")).select("user").distinct().collect()} <= stay
    lake.sensor_lake_refresh(spark, sf0001)
