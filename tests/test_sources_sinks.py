"""Readers and writers: CSV folders, JSON tables, schema conforming, keyed lookups, generic checks."""

import contextlib
import io
import os

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from lakeworks.operators.conform import conform_to_schema
from lakeworks.operators.keys import key_lookup
from lakeworks.operators.quality import foreign_key_check, schema_check
from lakeworks.plans import events
from lakeworks.schemas import schema
from lakeworks.sinks import files
from lakeworks.sinks.files import write_json_zone, write_keyed_table
from lakeworks.sources.delimited import read_csv_dir
from lakeworks.sources.json_files import read_json, register_json_table

CSV_SCHEMA = schema(", ".join(f"{c} string" for c in events.EVENT_CSV_HEADER))


def test_csv_folder_read_equals_line_parsing(spark, sf001, tmp_path):
    lines = pd.read_parquet(os.path.join(sf001, "landing_lines.parquet"))
    lines = lines[lines["path"].str.startswith("event_data/")].sort_values(["path", "line_no"])
    for path, group in lines.groupby("path"):
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(group["text"]) + "\n")
    read = read_csv_dir(spark, str(tmp_path / "event_data"), CSV_SCHEMA)
    parsed = events.event_csv_rows(spark.createDataFrame(lines[["path", "line_no", "text"]]))
    got = sorted(map(tuple, read.drop("source_file").collect()), key=repr)
    expected = sorted(map(tuple, parsed.select("f.*").collect()), key=repr)
    assert got == expected
    assert read.select("source_file").distinct().count() == lines["path"].nunique()


def test_json_zone_round_trip_and_failfast_table(spark, tmp_path):
    # Made-up readings for the test.
    df = spark.createDataFrame([("a@x.test", 1, 0.5), ("b@x.test", 2, None)], "user string, t long, x float")
    zone = str(tmp_path / "zone")
    write_json_zone(df, zone)
    assert sorted(map(tuple, read_json(spark, zone, df.schema, view="zone_rows").collect())) == \
        sorted(map(tuple, df.collect()))
    assert spark.sql("SELECT count(*) FROM zone_rows").first()[0] == 2
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part.json").write_text('{"user": "c@x.test", "t": 3}\n{"user": "cut\n', encoding="utf-8")
    table = register_json_table(spark, "landing_rows_failfast", str(bad), df.schema)
    with pytest.raises(Exception):
        table.collect()


def test_conform_to_schema_reports_misfits(spark):
    df = spark.createDataFrame([("12", "1.7E3", "ok"), ("x", "2.5", "too long text"), (None, "3", None)],
                               "a string, b string, c string")
    rows, rejects = conform_to_schema(df, schema("a int, b bigint, c string, d double"), {"c": 5})
    assert rows.columns == ["a", "b", "c", "d"]
    assert [tuple(r) for r in rows.collect()] == [(12, 1700, "ok", None), (None, None, None, None),
                                                  (None, 3, None, None)]
    assert sorted(map(tuple, rejects.collect())) == [("a", "x", "does not fit int"),
                                                    ("b", "2.5", "does not fit bigint"),
                                                    ("c", "too long text", "longer than 5")]


def test_key_lookup_reads_one_bucket(spark, sf001, tmp_path):
    table = write_keyed_table(spark, events.session_items(spark.read.parquet(os.path.join(sf001, "song_log.parquet"))),
                              "lookup_test_session_items", str(tmp_path / "t"), ["sessionId"],
                              ["sessionId", "itemInSession"], 8)
    some = table.select("sessionId").first()[0]
    rows = key_lookup(table, {"sessionId": some}, ["itemInSession"])
    out = io.StringIO()
    # Spark picks a plain scan for a lone lookup; with the bucketed scan on, the plan shows the pruning.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        with contextlib.redirect_stdout(out):
            rows.explain(mode="formatted")
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in out.getvalue()
    items = [r["itemInSession"] for r in rows.collect()]
    assert items == sorted(items) and items


def test_schema_and_foreign_key_checks(spark):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    report = {r["column_name"]: r["passed"] for r in schema_check(df, schema("id bigint, name string, x int")).collect()}
    assert report == {"id": False, "name": True, "x": False}
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    dim = spark.createDataFrame([(1,)], "k int")
    row = foreign_key_check(fact, "k", dim, "k", "fact_k_exists").first()
    assert (row["observed"], row["passed"]) == (1, False)


def test_lines_literal_rows_value_counts_and_numeric_text_order(spark, tmp_path):
    from lakeworks.operators.profile import value_counts
    from lakeworks.operators.ranking import sort_as_number
    from lakeworks.sinks.files import append_rows
    from lakeworks.sources.json_files import read_lines
    # Made-up title lines; the repeated line must be counted as a whole line.
    folder = tmp_path / "titles"
    folder.mkdir()
    (folder / "a.txt").write_text("Deep Dreams\nData House Rock\nDeep Dreams\n", encoding="utf-8")
    lines = read_lines(spark, str(folder))
    assert {r["value"]: r["count"] for r in value_counts(lines, "value").collect()} == {
        "Deep Dreams": 2, "Data House Rock": 1}
    table = append_rows(spark, str(tmp_path / "t"), [(1, "a")], "id int, name string")
    table = append_rows(spark, str(tmp_path / "t"), [(2, "b")], "id int, name string")
    assert sorted(map(tuple, table.collect())) == [(1, "a"), (2, "b")]
    ids = spark.createDataFrame([("10",), ("9",), ("x",), ("100",)], "v string")
    assert [r[0] for r in sort_as_number(ids, "v").collect()] == ["9", "10", "100", "x"]


def test_replacing_a_table_counts_while_writing_and_keeps_old_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a"), (2, None), (None, None)], "k int, v string")
    assert files.replace_if_filled(rows.limit(0), path) == {"rows": 0, "nulls": {"k": 0, "v": 0}}
    assert not files.path_exists(spark, files.current_dir(path))
    assert files.replace_if_filled(rows.repartition(3), path) == {"rows": 3, "nulls": {"k": 1, "v": 2}}
    assert files.replace_if_filled(rows.filter("k > 5"), path)["rows"] == 0
    stored = spark.read.parquet(files.current_dir(path))
    assert stored.columns == ["k", "v"] and stored.count() == 3
    broken = rows.selectExpr("k", "if(k = 2, raise_error('made up for the test'), v) as v")
    with pytest.raises(PySparkException):
        files.replace_if_filled(broken, path)
    assert spark.read.parquet(files.current_dir(path)).count() == 3
    assert files.replace_if_filled(rows.filter("k = 1"), path)["rows"] == 1
    assert spark.read.parquet(files.current_dir(path)).collect() == [(1, "a")]
