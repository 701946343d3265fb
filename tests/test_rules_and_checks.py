"""Loads under table rules and lists of SQL checks."""

import os

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.conform import TableRules, load_under_rules
from lakeworks.operators.quality import DataQualityError, run_sql_checks
from lakeworks.plans import music
from lakeworks.session import output_dir


def test_each_row_lands_with_its_outcome(spark, tmp_path):
    rows = [(1, "a"), (1, "b"), (2, "é" * 3), (2, ""), (None, "x"), (None, "toolong"), (3, None)]
    got = load_under_rules(spark.createDataFrame(rows, "id int, name string"), TableRules(("id",), {"name": 5}, key="id"), str(tmp_path / "t"))
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in got.filter("outcome <> 'loaded'").collect() if r["id"]) == [
        (1, "id is loaded already", "repeated"), (2, "name is longer than 5 bytes", "unfit")]
    assert {r["reason"] for r in got.filter("id is null").collect()} == {"id is missing", "id is missing; name is longer than 5 bytes"}
    table = spark.read.parquet(str(tmp_path / "t" / "outcome=loaded"))
    assert sorted(r["id"] for r in table.collect()) == [1, 2, 3]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ruled_load_accounts_for_every_row(spark, tables):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    report = {r["table_name"]: r for r in music.constrained_warehouse_load(spark, tables).collect()}
    fact = music.fact_songplays(spark, tables)
    plays = report["songplays"]
    assert plays["source_rows"] == fact.count() == plays["loaded_rows"] + plays["unfit_rows"] + plays["repeated_rows"]
    fit = fact.dropna(subset=["play_id", "start_time", "user_id"]).filter(
        ~F.exists(F.array("level", "song_id", "artist_id", "user_agent"), lambda c: F.coalesce(F.octet_length(c) > 256, F.lit(False)))
        & F.coalesce(F.octet_length("location") <= 500, F.lit(True)))
    assert plays["loaded_rows"] == fit.select("play_id").distinct().count()
    assert report["artists"]["repeated_rows"] == 0 and len(report) == 5
    table = spark.read.parquet(output_dir(spark, tables, "ruled_warehouse", "users", "outcome=loaded"))
    assert table.count() == table.select("user_id").distinct().count() == report["users"]["loaded_rows"]


def test_every_check_runs_and_failures_are_named(spark, sf0001):
    assert [r["passed"] for r in music.sql_quality_checks(spark, sf0001).collect()] == [True] * 3
    checks = [("SELECT 2", 2), ("SELECT 'a' WHERE false", None), ("SELECT nothing", None), ("SELECT 1", None), ("SELECT raise_error('x')", 0),
              ("SELECT level FROM users ORDER BY level DESC", "paid"), ("SELECT 1.0", 1), ("SELECT 'x'", 1), ("SELECT false, 3", False)]
    with pytest.raises(DataQualityError) as error:
        music.sql_quality_checks(spark, sf0001, checks)
    named = str(error.value)
    assert [query for query, _ in checks if query in named] == ["SELECT nothing", "SELECT 1", "SELECT raise_error('x')", "SELECT 'x'"]
    report = spark.read.parquet(output_dir(spark, sf0001, "warehouse", "sql_checks")).orderBy("position").collect()
    assert [(r["position"], r["observed"], r["passed"]) for r in report] == [
        (1, "2", True), (2, None, True), (3, None, False), (4, "1", False), (5, None, False), (6, "paid", True), (7, "1.0", True),
        (8, "x", False), (9, "false", True)]
    assert run_sql_checks(spark, []) == []
